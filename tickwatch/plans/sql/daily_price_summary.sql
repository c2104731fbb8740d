WITH @clean_lines@, @master@,
trades AS (
  SELECT l.*, m.symbol FROM clean_lines l JOIN master m ON m.token = l.token WHERE msg_type = 'T' AND ts IS NOT NULL
),
days AS (
  SELECT trade_date, token, symbol,
         first(price ORDER BY ts, stream_id, seq) FILTER (WHERE price IS NOT NULL) AS open_price,
         max(price) AS high_price, min(price) AS low_price,
         last(price ORDER BY ts, stream_id, seq) FILTER (WHERE price IS NOT NULL) AS close_price,
         count(*) AS row_count, coalesce(sum(qty), 0) AS sum_qty,
         coalesce(sum(CAST(price AS HUGEINT) * qty), 0) AS turnover
  FROM trades GROUP BY trade_date, token, symbol
),
closes AS (
  SELECT d.*, (SELECT last(e.close_price ORDER BY e.trade_date) FROM days e
               WHERE e.token = d.token AND e.trade_date < d.trade_date AND e.close_price IS NOT NULL) AS previous_close
  FROM days d
)
SELECT trade_date, token, symbol, open_price, high_price, low_price, close_price,
       CASE WHEN sum_qty <> 0 THEN turnover // sum_qty END AS qty_weighted_price, row_count, sum_qty, turnover,
       previous_close, close_price / nullif(previous_close, 0) - 1 AS price_change
FROM closes
