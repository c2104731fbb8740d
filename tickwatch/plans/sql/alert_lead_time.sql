WITH @alert_rows@,
earlier AS (
  SELECT a.bucket, a.token, a.trade_date, min(b.bucket) AS first_bucket, max(b.bucket) FILTER (WHERE b.bucket < a.bucket) AS previous
  FROM (SELECT DISTINCT bucket, token, trade_date FROM alert_rows) a
  JOIN alert_rows b ON b.token = a.token AND b.trade_date = a.trade_date
  GROUP BY a.bucket, a.token, a.trade_date
)
SELECT r.trade_date, stream_id, batch_id, r.bucket, r.token, symbol,
       date_sub('minute', first_bucket, r.bucket) AS minutes_since_first,
       date_sub('minute', previous, r.bucket) AS minutes_since_previous
FROM alert_rows r JOIN earlier e ON e.bucket = r.bucket AND e.token = r.token AND e.trade_date = r.trade_date
