WITH @master@,
per_token AS (
  SELECT token, count(*) AS n_rows,
         coalesce(list_sort(list(DISTINCT symbol) FILTER (WHERE symbol IS NOT NULL)), []) AS symbols
  FROM master_rows GROUP BY token
)
SELECT token, n_rows, symbols,
       CASE WHEN len(symbols) >= 2 THEN 'ambiguous' WHEN len(symbols) = 0 THEN 'no_symbol' WHEN n_rows > 1 THEN 'repeated' END AS problem
FROM per_token
WHERE len(symbols) >= 2 OR len(symbols) = 0 OR n_rows > 1
