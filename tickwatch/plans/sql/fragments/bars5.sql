timed5 AS (
  SELECT *, time_bucket(INTERVAL 5 minute, ts) AS bucket FROM clean_lines WHERE ts IS NOT NULL
),
trades5 AS (
  SELECT source_file, trade_date, stream_id, bucket, token, count(*) AS row_count,
         coalesce(sum(qty), 0) AS sum_qty,
         sum(CAST(price AS HUGEINT) * qty) AS notional
  FROM timed5 WHERE msg_type = 'T' AND token IS NOT NULL
  GROUP BY source_file, trade_date, stream_id, bucket, token
),
buys5 AS (
  SELECT source_file, bucket, token, count(*) AS row_count_buy
  FROM timed5 WHERE msg_type = 'N' AND side = 'B' AND token IS NOT NULL
  GROUP BY source_file, bucket, token
),
sells5 AS (
  SELECT source_file, bucket, token, count(*) AS row_count_sell
  FROM timed5 WHERE msg_type = 'N' AND side = 'S' AND token IS NOT NULL
  GROUP BY source_file, bucket, token
),
bars5 AS (
  SELECT t.source_file, t.trade_date, t.stream_id, t.bucket, t.token, m.symbol,
         t.row_count, t.sum_qty,
         CAST(CASE WHEN t.sum_qty <> 0 THEN t.notional // t.sum_qty END AS BIGINT) AS qty_weighted_price,
         b.row_count_buy, s.row_count_sell
  FROM trades5 t
  JOIN buys5 b ON b.source_file = t.source_file AND b.bucket = t.bucket AND b.token = t.token
  JOIN sells5 s ON s.source_file = t.source_file AND s.bucket = t.bucket AND s.token = t.token
  JOIN master m ON m.token = t.token
),
latest5 AS (
  SELECT source_file, max(bucket) AS latest_bucket FROM timed5 GROUP BY source_file
),
closed5 AS (
  SELECT b.* FROM bars5 b JOIN latest5 l ON l.source_file = b.source_file WHERE b.bucket < l.latest_bucket
)
