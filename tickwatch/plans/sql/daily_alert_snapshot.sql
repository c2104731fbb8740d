WITH @alert_rows@
SELECT bucket, token, row_count, sum_qty, qty_weighted_price, symbol, row_count_buy, row_count_sell,
       normean_quantity, normean_trd, trade_date, stream_id, batch_id
FROM alert_rows WHERE trade_date = DATE '2023-12-13'
