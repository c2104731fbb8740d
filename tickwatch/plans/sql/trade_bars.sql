WITH @clean_lines@, @master@,
timed AS (SELECT *, time_bucket(INTERVAL 1 minute, ts) AS bucket FROM clean_lines WHERE ts IS NOT NULL),
t AS (
  SELECT trade_date, stream_id, bucket, token, count(*) AS row_count, coalesce(sum(qty), 0) AS sum_qty,
         sum(CAST(price AS HUGEINT) * qty) AS notional
  FROM timed WHERE msg_type = 'T' AND token IS NOT NULL
  GROUP BY source_file, trade_date, stream_id, bucket, token
)
SELECT t.trade_date, t.stream_id, t.bucket, t.token, m.symbol, t.row_count, t.sum_qty,
       CAST(CASE WHEN t.sum_qty <> 0 THEN t.notional // t.sum_qty END AS BIGINT) AS qty_weighted_price,
       CAST(t.notional AS DECIMAL(38, 0)) AS notional
FROM t JOIN master m ON m.token = t.token
