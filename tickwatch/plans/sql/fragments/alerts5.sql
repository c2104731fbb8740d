scaled5 AS (
  SELECT symbol, normean_quantity // 75 AS normean_quantity, normean_trd // 75 AS normean_trd FROM baseline
),
alerts5 AS (
  SELECT c.trade_date, c.stream_id, c.bucket, c.token, c.symbol, c.row_count, c.sum_qty, c.qty_weighted_price,
         c.row_count_buy, c.row_count_sell, s.normean_quantity, s.normean_trd
  FROM closed5 c JOIN scaled5 s ON s.symbol = c.symbol
  WHERE s.normean_trd > 0 AND c.row_count > 3 * s.normean_trd
)
