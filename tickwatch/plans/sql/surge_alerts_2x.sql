WITH @clean_lines@, @master@, @baseline@, @bars1@,
class_latest AS (
  SELECT source_file,
         max(bucket) FILTER (WHERE msg_type = 'T') AS lt,
         max(bucket) FILTER (WHERE msg_type = 'N' AND side = 'B') AS lb,
         max(bucket) FILTER (WHERE msg_type = 'N' AND side = 'S') AS ls
  FROM timed1 GROUP BY source_file
),
doubled AS (
  SELECT symbol, 2 * (normean_quantity // 375) AS normean_quantity, 2 * (normean_trd // 375) AS normean_trd FROM baseline
)
SELECT b.trade_date, b.stream_id, b.bucket, b.token, b.symbol, b.row_count, b.sum_qty, b.qty_weighted_price,
       b.row_count_buy, b.row_count_sell, d.normean_quantity, d.normean_trd
FROM bars1 b JOIN class_latest c USING (source_file) JOIN doubled d ON d.symbol = b.symbol
WHERE b.bucket < c.lt AND b.bucket < c.lb AND b.bucket < c.ls AND b.row_count > d.normean_trd
