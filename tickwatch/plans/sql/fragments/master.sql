master_rows AS (
  SELECT token, nullif(upper(trim(symbol)), '') AS symbol, series FROM token_master
),
master AS (
  SELECT token, min(symbol) AS symbol
  FROM master_rows WHERE symbol IS NOT NULL
  GROUP BY token HAVING count(DISTINCT symbol) = 1
)
