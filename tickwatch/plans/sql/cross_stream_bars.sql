WITH @clean_lines@, @master@,
timed AS (SELECT *, time_bucket(INTERVAL 1 minute, ts) AS bucket FROM clean_lines WHERE ts IS NOT NULL),
merged AS (
  SELECT trade_date, bucket, token,
         count(*) FILTER (WHERE msg_type = 'T') AS row_count,
         coalesce(sum(qty) FILTER (WHERE msg_type = 'T'), 0) AS sum_qty,
         sum(CAST(price AS HUGEINT) * qty) FILTER (WHERE msg_type = 'T') AS notional,
         count(*) FILTER (WHERE msg_type = 'N' AND side = 'B') AS row_count_buy,
         count(*) FILTER (WHERE msg_type = 'N' AND side = 'S') AS row_count_sell,
         count(DISTINCT source_file) FILTER (WHERE msg_type = 'T' OR (msg_type = 'N' AND side IN ('B', 'S'))) AS n_streams
  FROM timed WHERE token IS NOT NULL
  GROUP BY trade_date, bucket, token
),
front AS (
  SELECT trade_date, min(latest) AS day_front
  FROM (SELECT source_file, trade_date, max(bucket) AS latest FROM timed GROUP BY source_file, trade_date) AS f
  GROUP BY trade_date
)
SELECT g.trade_date, g.bucket, g.token, m.symbol, g.row_count, g.sum_qty,
       CAST(CASE WHEN g.sum_qty <> 0 THEN g.notional // g.sum_qty END AS BIGINT) AS qty_weighted_price,
       g.row_count_buy, g.row_count_sell, CAST(g.n_streams AS BIGINT) AS n_streams
FROM merged g JOIN master m ON m.token = g.token JOIN front f ON f.trade_date = g.trade_date
WHERE g.row_count >= 1 AND g.row_count_buy >= 1 AND g.row_count_sell >= 1 AND g.bucket < f.day_front
