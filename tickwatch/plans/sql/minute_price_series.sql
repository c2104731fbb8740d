WITH @clean_lines@, @master@, @holidays@,
trades AS (
  SELECT l.*, m.symbol, time_bucket(INTERVAL 1 minute, ts) AS bucket FROM clean_lines l JOIN master m ON m.token = l.token
  WHERE msg_type = 'T' AND price IS NOT NULL AND isodow(trade_date) < 6
    AND trade_date NOT IN (SELECT holiday_date FROM holiday_dates WHERE holiday_date IS NOT NULL)
    AND ts >= trade_date + to_minutes(555) AND ts < trade_date + to_minutes(930)
),
grid AS (
  SELECT d.*, trade_date + to_minutes(555 + i) AS bucket FROM (SELECT DISTINCT trade_date, token, symbol FROM trades) d, range(375) r(i)
),
minutes AS (
  SELECT trade_date, token, bucket, first(price ORDER BY ts, stream_id, seq) AS o, max(price) AS h, min(price) AS l, last(price ORDER BY ts, stream_id, seq) AS c,
         count(*) AS row_count, coalesce(sum(qty), 0) AS sum_qty
  FROM trades GROUP BY trade_date, token, bucket
),
filled AS (
  SELECT g.*, o, h, l, row_count, sum_qty, last_value(c IGNORE NULLS) OVER (PARTITION BY g.trade_date, g.token ORDER BY g.bucket) AS last_close
  FROM grid g LEFT JOIN minutes m ON m.trade_date = g.trade_date AND m.token = g.token AND m.bucket = g.bucket
)
SELECT trade_date, token, bucket, symbol, coalesce(o, last_close) AS open_price, coalesce(h, last_close) AS high_price, coalesce(l, last_close) AS low_price,
       last_close AS close_price, coalesce(row_count, 0) AS row_count, coalesce(sum_qty, 0) AS sum_qty
FROM filled
