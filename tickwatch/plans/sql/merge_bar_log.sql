WITH @bar_rows@
SELECT trade_date, stream_id, bucket, token, symbol, CAST(row_count AS BIGINT) AS row_count, CAST(sum_qty AS BIGINT) AS sum_qty,
       qty_weighted_price, CAST(row_count_buy AS BIGINT) AS row_count_buy, CAST(row_count_sell AS BIGINT) AS row_count_sell, n_parts
FROM merged_bars
