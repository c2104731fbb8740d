WITH @clean_lines@, @master@, @holidays@,
trades AS (
  SELECT l.*, m.symbol FROM clean_lines l JOIN master m ON m.token = l.token
  WHERE msg_type = 'T' AND ts IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL AND isodow(trade_date) < 6
    AND trade_date NOT IN (SELECT holiday_date FROM holiday_dates WHERE holiday_date IS NOT NULL)
),
moves AS (
  SELECT *, sign(price - lag(price) OVER own) AS move, sum(qty) OVER own AS day_qty, sum(CAST(price AS HUGEINT) * qty) OVER own AS turnover
  FROM trades WINDOW own AS (PARTITION BY trade_date, token ORDER BY ts, stream_id, seq)
)
SELECT trade_date, row_number() OVER (PARTITION BY trade_date ORDER BY ts, stream_id, seq) AS position, stream_id, seq, ts, token, symbol, price, qty,
       coalesce(last_value(nullif(move, 0) IGNORE NULLS) OVER (PARTITION BY trade_date, token ORDER BY ts, stream_id, seq), 0) AS direction,
       day_qty, CASE WHEN day_qty <> 0 THEN turnover // day_qty END AS day_price
FROM moves
