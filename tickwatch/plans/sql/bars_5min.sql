WITH @clean_lines@, @master@, @bars5@
SELECT trade_date, stream_id, bucket, token, symbol, row_count, sum_qty, qty_weighted_price, row_count_buy, row_count_sell FROM bars5
