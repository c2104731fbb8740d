WITH lines AS (
  SELECT DISTINCT source_file, src_seq, seq, msg_type, c3, c4, price, qty, ts_ns FROM raw_ticks
),
typed AS (
  SELECT CAST(strptime(regexp_extract(source_file, '^DUMP_(\d{8})_', 1), '%Y%m%d') AS DATE) AS trade_date,
         CAST(regexp_extract(source_file, '^DUMP_\d{8}_(\d{6})\.', 1) AS INTEGER) - 73000 AS stream_id,
         msg_type,
         CASE WHEN msg_type = 'T'
              THEN CASE WHEN regexp_full_match(trim(c4), '\d+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(c4), '^(\d+)', 1) AS BIGINT) END
              ELSE CASE WHEN regexp_full_match(trim(c3), '\d+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(c3), '^(\d+)', 1) AS BIGINT) END
         END AS token,
         make_timestamp(CAST(ts_ns // 1000 AS BIGINT) + 315532800000000) AS ts
  FROM lines
)
SELECT trade_date, stream_id, count(*) AS n_lines,
       count(*) FILTER (WHERE msg_type = 'T') AS n_trades, count(*) FILTER (WHERE msg_type = 'N') AS n_new,
       count(*) FILTER (WHERE msg_type = 'M') AS n_modify, count(*) FILTER (WHERE msg_type = 'X') AS n_cancel,
       count(*) FILTER (WHERE msg_type IS NULL OR msg_type NOT IN ('T', 'N', 'M', 'X')) AS n_other,
       count(DISTINCT token) AS n_tokens, min(ts) AS first_ts, max(ts) AS last_ts
FROM typed GROUP BY trade_date, stream_id
