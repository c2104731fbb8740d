WITH @raw_lines@, @master@,
token_state AS (
  SELECT token, count(DISTINCT symbol) AS n_symbols FROM master_rows GROUP BY token
),
flagged AS (
  SELECT l.trade_date, l.token, l.msg_type,
         CASE WHEN t.token IS NULL THEN 'absent' WHEN t.n_symbols = 0 THEN 'no_symbol' WHEN t.n_symbols >= 2 THEN 'ambiguous' END AS reason
  FROM raw_lines l LEFT JOIN token_state t ON t.token = l.token
  WHERE l.token IS NOT NULL
)
SELECT trade_date, token, reason, count(*) AS n_lines, count(*) FILTER (WHERE msg_type = 'T') AS n_trades
FROM flagged WHERE reason IS NOT NULL GROUP BY trade_date, token, reason
