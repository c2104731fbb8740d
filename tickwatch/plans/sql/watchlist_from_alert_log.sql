WITH @alert_rows@
SELECT bucket, token, row_count, sum_qty, qty_weighted_price, symbol, row_count_buy, row_count_sell,
       normean_quantity, normean_trd, trade_date, stream_id, batch_id, repeat,
       CASE WHEN normean_quantity <> 0 THEN sum_qty // normean_quantity END AS ratio_qty
FROM counted_alerts
WHERE repeat >= 4 AND row_count >= 20 AND coalesce(sum_qty >= 2 * normean_quantity, false)
