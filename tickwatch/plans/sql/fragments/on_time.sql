judged AS (
  SELECT *, max(bucket) OVER (PARTITION BY source_file ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM (SELECT *, time_bucket(INTERVAL 1 minute, ts) AS bucket FROM clean_lines WHERE ts IS NOT NULL) AS t
),
on_time AS (SELECT * FROM judged WHERE newest_before IS NULL OR bucket >= newest_before),
file_front AS (SELECT source_file, max(bucket) AS front FROM judged GROUP BY source_file),
stream_bars AS (
  SELECT o.source_file, any_value(o.trade_date) AS trade_date, any_value(o.stream_id) AS stream_id, o.bucket, o.token,
         count(*) FILTER (WHERE msg_type = 'T') AS row_count,
         coalesce(sum(qty) FILTER (WHERE msg_type = 'T'), 0) AS sum_qty,
         sum(CAST(price AS HUGEINT) * qty) FILTER (WHERE msg_type = 'T') AS notional,
         count(*) FILTER (WHERE msg_type = 'N' AND side = 'B') AS row_count_buy,
         count(*) FILTER (WHERE msg_type = 'N' AND side = 'S') AS row_count_sell
  FROM on_time o WHERE o.token IS NOT NULL GROUP BY o.source_file, o.bucket, o.token
),
stream_closed AS (
  SELECT b.trade_date, b.stream_id, b.bucket, b.token, m.symbol, b.row_count, b.sum_qty,
         CAST(CASE WHEN b.sum_qty <> 0 THEN b.notional // b.sum_qty END AS BIGINT) AS qty_weighted_price,
         b.row_count_buy, b.row_count_sell
  FROM stream_bars b JOIN master m ON m.token = b.token JOIN file_front f ON f.source_file = b.source_file
  WHERE b.row_count >= 1 AND b.row_count_buy >= 1 AND b.row_count_sell >= 1 AND b.bucket < f.front
)
