WITH @clean_lines@, @master@, @bars1@,
class_latest AS (
  SELECT source_file,
         max(bucket) FILTER (WHERE msg_type = 'T') AS lt,
         max(bucket) FILTER (WHERE msg_type = 'N' AND side = 'B') AS lb,
         max(bucket) FILTER (WHERE msg_type = 'N' AND side = 'S') AS ls
  FROM timed1 GROUP BY source_file
)
SELECT trade_date, stream_id, bucket, token, symbol, row_count, sum_qty, qty_weighted_price, row_count_buy, row_count_sell
FROM bars1 b JOIN class_latest c USING (source_file)
WHERE b.bucket < c.lt AND b.bucket < c.lb AND b.bucket < c.ls
