WITH @clean_lines@, @master@, @bars1@,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY trade_date, stream_id ORDER BY bucket, token) AS rnk FROM bars1
)
SELECT trade_date, stream_id, bucket, token, symbol, row_count, sum_qty, qty_weighted_price, row_count_buy, row_count_sell, CAST(rnk AS INTEGER) AS rank FROM ranked WHERE rnk <= 3
