WITH @clean_lines@, @master@, @baseline@, @holidays@, @bars1@, @alerts1@,
past AS (
  SELECT DISTINCT source_file, seq, msg_type, c3, c4, price, qty, ts,
         CAST(strptime(regexp_extract(source_file, '^DUMP_(\d{8})_', 1), '%Y%m%d') AS DATE) AS trade_date
  FROM bar_log_ticks
),
past_days AS (
  SELECT * FROM past WHERE isodow(trade_date) < 6 AND trade_date NOT IN (SELECT holiday_date FROM holiday_dates WHERE holiday_date IS NOT NULL)
),
usual AS (
  SELECT token, quarter, count(*) AS n, 15 * (SELECT count(DISTINCT trade_date) FROM past_days) AS minutes
  FROM (
    SELECT TRY_CAST(regexp_extract(trim(c4), '^(\d+)(\.0+)?$', 1) AS BIGINT) AS token, hour(CAST(ts AS TIMESTAMP)) * 4 + minute(CAST(ts AS TIMESTAMP)) // 15 AS quarter
    FROM past_days WHERE msg_type = 'T' AND regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?')
  ) WHERE token IS NOT NULL GROUP BY token, quarter
)
SELECT c.trade_date, c.stream_id, c.bucket, c.token, c.symbol, c.row_count, c.sum_qty, c.qty_weighted_price, c.row_count_buy, c.row_count_sell,
       u.n / u.minutes AS usual_trades,
       EXISTS (SELECT 1 FROM alerts1 a WHERE a.trade_date = c.trade_date AND a.stream_id = c.stream_id AND a.bucket = c.bucket AND a.token = c.token) AS in_surge_alerts_3x
FROM closed1 c JOIN usual u ON u.token = c.token AND u.quarter = hour(c.bucket) * 4 + minute(c.bucket) // 15
WHERE c.row_count * u.minutes > 3 * u.n AND c.row_count >= 20
  AND isodow(c.trade_date) < 6 AND c.trade_date NOT IN (SELECT holiday_date FROM holiday_dates WHERE holiday_date IS NOT NULL)
