WITH @clean_lines@, @master@,
timed AS (SELECT *, time_bucket(INTERVAL 1 minute, ts) AS bucket FROM clean_lines WHERE ts IS NOT NULL),
o AS (
  SELECT trade_date, stream_id, bucket, token, count(*) AS n
  FROM timed WHERE msg_type = 'N' AND side = 'B' AND token IS NOT NULL
  GROUP BY source_file, trade_date, stream_id, bucket, token
)
SELECT o.trade_date, o.stream_id, o.bucket, o.token, m.symbol, o.n AS row_count_buy
FROM o JOIN master m ON m.token = o.token
