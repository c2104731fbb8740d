WITH @clean_lines@, @master@, @baseline@, @bars1@, @bars5@,
bars AS (
  SELECT 1 AS width, c.*, normean_quantity // 375 AS normal_qty, normean_trd // 375 AS normal_trades
  FROM closed1 c JOIN baseline b ON b.symbol = c.symbol
  UNION ALL
  SELECT 5 AS width, c.*, normean_quantity // 75 AS normal_qty, normean_trd // 75 AS normal_trades
  FROM closed5 c JOIN baseline b ON b.symbol = c.symbol
),
tried AS (SELECT *, unnest([2, 3, 4, 5]) AS multiplier FROM bars),
alerts AS (
  SELECT *, count(*) OVER (PARTITION BY width, multiplier, trade_date, token ORDER BY bucket
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS repeat
  FROM tried WHERE normal_trades > 0 AND row_count > multiplier * normal_trades
),
days AS (SELECT DISTINCT trade_date FROM clean_lines),
widths AS (SELECT trade_date, unnest([1, 5]) AS width FROM days),
rules AS (SELECT *, unnest([2, 3, 4, 5]) AS multiplier FROM widths),
settings AS (SELECT *, unnest([20, 30]) AS min_trades FROM rules)
SELECT s.trade_date, s.width, s.multiplier, s.min_trades,
       count(a.token) AS n_alerts, count(DISTINCT a.token) AS n_alert_tokens,
       count(a.token) FILTER (WHERE repeat >= 4 AND row_count >= min_trades AND sum_qty >= 2 * normal_qty) AS n_watchlist,
       count(DISTINCT a.token) FILTER (WHERE repeat >= 4 AND row_count >= min_trades AND sum_qty >= 2 * normal_qty) AS n_watchlist_tokens
FROM settings s LEFT JOIN alerts a ON a.trade_date = s.trade_date AND a.width = s.width AND a.multiplier = s.multiplier
GROUP BY s.trade_date, s.width, s.multiplier, s.min_trades
