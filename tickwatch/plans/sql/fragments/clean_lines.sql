clean_lines AS (
  SELECT source_file,
         CAST(strptime(regexp_extract(source_file, '^DUMP_(\d{8})_', 1), '%Y%m%d') AS DATE) AS trade_date,
         CAST(regexp_extract(source_file, '^DUMP_\d{8}_(\d{6})\.', 1) AS INTEGER) - 73000 AS stream_id,
         seq, msg_type,
         CASE WHEN msg_type = 'T'
              THEN CASE WHEN regexp_full_match(trim(c4), '\d+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(c4), '^(\d+)', 1) AS BIGINT) END
              ELSE CASE WHEN regexp_full_match(trim(c3), '\d+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(c3), '^(\d+)', 1) AS BIGINT) END
         END AS token,
         CASE WHEN msg_type IS DISTINCT FROM 'T' AND c4 IN ('B', 'S') THEN c4 END AS side,
         price, qty,
         CASE WHEN regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?')
              THEN TRY_CAST(substr(ts, 1, 26) AS TIMESTAMP) END AS ts
  FROM (SELECT DISTINCT source_file, seq, msg_type, c3, c4, price, qty, ts FROM clean_ticks) AS d
)
