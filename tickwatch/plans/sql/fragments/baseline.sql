baseline_rows AS (
  SELECT DISTINCT nullif(upper(trim(stock)), '') AS symbol, normean_quantity, normean_trd FROM norm_baseline
),
baseline AS (
  SELECT symbol, min(normean_quantity) AS normean_quantity, min(normean_trd) AS normean_trd
  FROM baseline_rows WHERE symbol IS NOT NULL
  GROUP BY symbol HAVING count(*) = 1
)
