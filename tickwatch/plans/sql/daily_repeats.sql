WITH @alert_rows@
SELECT trade_date, token, count(*) AS repeat, min(bucket) AS first_bucket, max(bucket) AS last_bucket
FROM alert_rows GROUP BY trade_date, token
