WITH @clean_lines@, @master@, @holidays@,
clean_days AS (
  SELECT DISTINCT CAST(strptime(regexp_extract(source_file, '^DUMP_(\d{8})_', 1), '%Y%m%d') AS DATE) AS trade_date FROM clean_ticks
),
trading AS (
  SELECT trade_date FROM clean_days
  WHERE isodow(trade_date) <= 5
    AND trade_date NOT IN (SELECT holiday_date FROM holiday_dates WHERE holiday_date IS NOT NULL)
),
n AS (SELECT count(*) AS d FROM trading),
per_symbol AS (
  SELECT m.symbol, count(*) AS n_trades, coalesce(sum(l.qty), 0) AS qty
  FROM clean_lines l JOIN master m ON m.token = l.token
  WHERE l.msg_type = 'T' AND l.ts IS NOT NULL AND l.trade_date IN (SELECT trade_date FROM trading)
  GROUP BY m.symbol
)
SELECT p.symbol AS stock,
       CAST(CASE WHEN n.d <> 0 THEN p.qty // n.d END AS BIGINT) AS normean_quantity,
       CAST(CASE WHEN n.d <> 0 THEN p.n_trades // n.d END AS BIGINT) AS normean_trd
FROM per_symbol p, n
