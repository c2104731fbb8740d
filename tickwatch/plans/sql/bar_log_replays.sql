WITH keyed AS (
  SELECT trade_date, stream_id, bucket, token, batch_id, count(*) AS copies
  FROM bar_log GROUP BY trade_date, stream_id, bucket, token, batch_id
),
per_bar AS (
  SELECT trade_date, stream_id, bucket, token, sum(copies) AS n_rows, count(*) AS n_distinct
  FROM keyed GROUP BY trade_date, stream_id, bucket, token
)
SELECT trade_date, stream_id, CAST(sum(n_rows) AS BIGINT) AS n_rows, CAST(sum(n_distinct) AS BIGINT) AS n_distinct,
       count(*) AS n_bars, count(*) FILTER (WHERE n_distinct >= 2) AS n_split_bars
FROM per_bar GROUP BY trade_date, stream_id
