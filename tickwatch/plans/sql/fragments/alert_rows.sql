alert_rows AS (
  SELECT DISTINCT timezone('UTC', bucket) AS bucket, token, row_count, sum_qty, qty_weighted_price, symbol,
         row_count_buy, row_count_sell, normean_quantity, normean_trd, trade_date, stream_id, batch_id
  FROM alert_log
),
counted_alerts AS (
  SELECT *, count(*) OVER (PARTITION BY trade_date, token ORDER BY bucket RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS repeat
  FROM alert_rows
)
