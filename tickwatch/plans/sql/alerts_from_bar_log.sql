WITH @bar_rows@, @baseline@
SELECT m.trade_date, m.stream_id, m.bucket, m.token, m.symbol, CAST(m.row_count AS BIGINT) AS row_count,
       CAST(m.sum_qty AS BIGINT) AS sum_qty, m.qty_weighted_price, CAST(m.row_count_buy AS BIGINT) AS row_count_buy,
       CAST(m.row_count_sell AS BIGINT) AS row_count_sell,
       b.normean_quantity // 375 AS normean_quantity, b.normean_trd // 375 AS normean_trd
FROM merged_bars m JOIN baseline b ON b.symbol = m.symbol
WHERE b.normean_trd // 375 > 0 AND m.row_count > 3 * (b.normean_trd // 375)
