WITH @clean_lines@, @master@, @baseline@, @bars5@, @alerts5@
SELECT trade_date, stream_id, bucket, token, symbol, row_count, sum_qty, qty_weighted_price, row_count_buy, row_count_sell, normean_quantity, normean_trd FROM alerts5
