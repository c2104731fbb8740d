WITH @alert_rows@,
factors AS (
  SELECT a.bucket, a.token, a.trade_date, sum(b.row_count_buy) AS buys, nullif(sum(b.row_count_sell), 0) AS sells,
         sum(b.row_count_buy) FILTER (WHERE b.bucket <= a.bucket) AS buys_so_far,
         nullif(sum(b.row_count_sell) FILTER (WHERE b.bucket <= a.bucket), 0) AS sells_so_far
  FROM (SELECT DISTINCT bucket, token, trade_date FROM alert_rows) a
  JOIN alert_rows b ON b.token = a.token AND b.trade_date = a.trade_date
  GROUP BY a.bucket, a.token, a.trade_date
)
SELECT c.bucket, c.token, row_count, sum_qty, qty_weighted_price, symbol, row_count_buy, row_count_sell,
       normean_quantity, normean_trd, c.trade_date, stream_id, batch_id, repeat,
       CASE WHEN normean_quantity <> 0 THEN sum_qty // normean_quantity END AS ratio_qty,
       buys / sells AS factor_buy, buys_so_far / sells_so_far AS factor_buy_so_far
FROM counted_alerts c JOIN factors f ON f.bucket = c.bucket AND f.token = c.token AND f.trade_date = c.trade_date
WHERE repeat >= 4 AND row_count >= 20 AND coalesce(sum_qty >= 2 * normean_quantity, false)
