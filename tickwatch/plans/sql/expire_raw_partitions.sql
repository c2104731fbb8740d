WITH lines AS (SELECT DISTINCT source_file, src_seq FROM raw_ticks),
keyed AS (
  SELECT CAST(strptime(regexp_extract(source_file, '^DUMP_(\d{8})_', 1), '%Y%m%d') AS DATE) AS trade_date,
         CAST(regexp_extract(source_file, '^DUMP_\d{8}_(\d{6})\.', 1) AS INTEGER) - 73000 AS stream_id
  FROM lines
)
SELECT trade_date, stream_id, count(*) AS n_lines FROM keyed
WHERE trade_date < DATE '2024-01-06' - INTERVAL 3 DAY GROUP BY trade_date, stream_id
