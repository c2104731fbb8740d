WITH @clean_lines@,
timed AS (SELECT *, time_bucket(INTERVAL 1 minute, ts) AS bucket FROM clean_lines WHERE ts IS NOT NULL)
SELECT source_file, any_value(trade_date) AS trade_date, any_value(stream_id) AS stream_id,
       max(bucket) AS latest_bucket,
       max(bucket) FILTER (WHERE msg_type = 'T') AS latest_trade_bucket,
       max(bucket) FILTER (WHERE msg_type = 'N' AND side = 'B') AS latest_buy_bucket,
       max(bucket) FILTER (WHERE msg_type = 'N' AND side = 'S') AS latest_sell_bucket
FROM timed GROUP BY source_file
