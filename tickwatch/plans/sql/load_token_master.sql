WITH @master@,
series_agree AS (
  SELECT token,
         CASE WHEN count(DISTINCT series) = 1 AND count(series) = count(*) THEN min(series) END AS series
  FROM master_rows WHERE symbol IS NOT NULL GROUP BY token
)
SELECT m.token, m.symbol, s.series FROM master m JOIN series_agree s USING (token)
