WITH clean_ticks AS (SELECT * FROM bar_log_ticks), @clean_lines@, @master@, @bars1@, @bar_rows@,
compared AS (
  SELECT coalesce(s.trade_date, r.trade_date) AS trade_date, coalesce(s.stream_id, r.stream_id) AS stream_id,
         coalesce(s.bucket, r.bucket) AS bucket, coalesce(s.token, r.token) AS token,
         CASE WHEN s.token IS NULL THEN 'missing' WHEN r.token IS NULL THEN 'extra'
              WHEN s.row_count <> r.row_count OR s.sum_qty <> r.sum_qty
                OR s.row_count_buy <> r.row_count_buy OR s.row_count_sell <> r.row_count_sell THEN 'changed'
              WHEN s.qty_weighted_price IS DISTINCT FROM r.qty_weighted_price
               AND NOT coalesce(s.n_parts > 1 AND s.qty_weighted_price + 1 = r.qty_weighted_price, false) THEN 'changed'
         END AS status,
         s.row_count AS stored_row_count, s.sum_qty AS stored_sum_qty, s.qty_weighted_price AS stored_price,
         s.row_count_buy AS stored_row_count_buy, s.row_count_sell AS stored_row_count_sell,
         r.row_count AS rebuilt_row_count, r.sum_qty AS rebuilt_sum_qty, r.qty_weighted_price AS rebuilt_price,
         r.row_count_buy AS rebuilt_row_count_buy, r.row_count_sell AS rebuilt_row_count_sell
  FROM merged_bars s FULL JOIN closed1 r
    ON s.trade_date = r.trade_date AND s.stream_id = r.stream_id AND s.bucket = r.bucket AND s.token = r.token
)
SELECT * FROM compared WHERE status IS NOT NULL
