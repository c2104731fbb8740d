@holidays@,
dump_texts AS (
  SELECT source_file, string_agg(piece, '' ORDER BY piece_no) AS content
  FROM (SELECT DISTINCT source_file, piece_no, piece FROM dump_pieces) AS p
  GROUP BY source_file
),
text_lines AS (
  SELECT source_file, generate_subscripts(parts, 1) AS place, unnest(parts) AS line, len(parts) AS n
  FROM (SELECT source_file, string_split(content, chr(10)) AS parts FROM dump_texts) AS t
),
split_lines AS (
  SELECT source_file, place, string_split(line, ',') AS f FROM text_lines WHERE place < n
),
read_lines AS (
  SELECT source_file, place, TRY_CAST(f[1] AS BIGINT) AS src_seq, TRY_CAST(f[5] AS BIGINT) AS seq, nullif(f[6], '') AS msg_type,
         TRY_CAST(f[7] AS BIGINT) AS ts_ns, nullif(f[8], '') AS c2, nullif(f[9], '') AS c3, nullif(f[10], '') AS c4,
         TRY_CAST(nullif(f[11], '') AS BIGINT) AS price, TRY_CAST(nullif(f[12], '') AS BIGINT) AS qty
  FROM split_lines
  WHERE len(f) = 12
    AND regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[5], '[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[7], '[0-9]+') AND TRY_CAST(f[7] AS BIGINT) IS NOT NULL
    AND (f[11] = '' OR regexp_full_match(f[11], '[0-9]+') AND TRY_CAST(f[11] AS BIGINT) IS NOT NULL)
    AND (f[12] = '' OR regexp_full_match(f[12], '[0-9]+') AND TRY_CAST(f[12] AS BIGINT) IS NOT NULL)
),
first_of_number AS (
  SELECT *, CAST(strptime(regexp_extract(source_file, '^DUMP_(\d{8})_', 1), '%Y%m%d') AS DATE) AS trade_date,
         CAST(regexp_extract(source_file, '^DUMP_\d{8}_(\d{6})\.', 1) AS INTEGER) - 73000 AS stream_id
  FROM read_lines QUALIFY row_number() OVER (PARTITION BY source_file, src_seq ORDER BY place) = 1
),
grown_lines AS (
  SELECT *, make_timestamp(ts_ns // 1000 + 315532800000000) AS ts,
         CASE WHEN msg_type = 'T'
              THEN CASE WHEN regexp_full_match(trim(c4), '\d+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(c4), '^(\d+)', 1) AS BIGINT) END
              ELSE CASE WHEN regexp_full_match(trim(c3), '\d+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(c3), '^(\d+)', 1) AS BIGINT) END
         END AS token,
         CASE WHEN msg_type IS DISTINCT FROM 'T' AND c4 IN ('B', 'S') THEN c4 END AS side
  FROM first_of_number
  WHERE msg_type IS DISTINCT FROM 'M' AND isodow(trade_date) < 6
    AND trade_date NOT IN (SELECT holiday_date FROM holiday_dates WHERE holiday_date IS NOT NULL)
)
