WITH lines AS (
  SELECT DISTINCT source_file, src_seq, make_timestamp(CAST(ts_ns // 1000 AS BIGINT) + 315532800000000) AS event_ts
  FROM raw_ticks WHERE ts_ns IS NOT NULL
),
per_inc AS (
  SELECT i.source_file, i.increment_no, i.start_seq, i.end_seq, timezone('UTC', i.fetched_at) AS fetched_at, max(l.event_ts) AS latest
  FROM replica_increments i JOIN lines l ON l.source_file = i.source_file AND l.src_seq > i.start_seq AND l.src_seq <= i.end_seq
  WHERE i.status = 'ok'
  GROUP BY i.source_file, i.increment_no, i.start_seq, i.end_seq, i.fetched_at
),
lag AS (SELECT source_file, (epoch_us(fetched_at) - epoch_us(latest)) / 1000000.0 AS lag FROM per_inc)
SELECT source_file, count(*) AS n_increments, max(lag) AS max_lag_seconds, avg(lag) AS avg_lag_seconds
FROM lag GROUP BY source_file
