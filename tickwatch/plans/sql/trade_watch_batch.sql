WITH @clean_lines@, @master@, @baseline@, @bars1@, @alerts1@,
counted AS (
  SELECT *,
         count(*) OVER (PARTITION BY trade_date, token ORDER BY bucket RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS repeat,
         CASE WHEN normean_quantity <> 0 THEN sum_qty // normean_quantity END AS ratio_qty
  FROM alerts1
)
SELECT trade_date, stream_id, bucket, token, symbol, row_count, sum_qty, qty_weighted_price, row_count_buy, row_count_sell,
       normean_quantity, normean_trd, CAST(repeat AS BIGINT) AS repeat, CAST(ratio_qty AS BIGINT) AS ratio_qty
FROM counted
WHERE repeat >= 4 AND row_count >= 20 AND coalesce(sum_qty >= 2 * normean_quantity, false)
