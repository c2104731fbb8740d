WITH @clean_lines@, @master@, @baseline@, @bars1@, @alerts1@,
priced AS MATERIALIZED (
  SELECT trade_date, token, ts, stream_id, seq, price, qty FROM clean_lines
  WHERE msg_type = 'T' AND ts IS NOT NULL AND token IS NOT NULL AND price IS NOT NULL
),
asked AS MATERIALIZED (
  SELECT trade_date, stream_id, bucket, token, symbol, bucket + INTERVAL 1 minute AS ended, unnest([5, 15, 30]) AS horizon FROM alerts1
),
found AS (
  SELECT a.trade_date, a.stream_id, a.bucket, a.token, a.horizon, a.symbol,
         last(t.price ORDER BY t.ts, t.stream_id, t.seq) FILTER (WHERE t.ts < a.ended) AS price_at,
         last(t.price ORDER BY t.ts, t.stream_id, t.seq) AS price_after,
         count(*) FILTER (WHERE t.ts >= a.ended) AS trades_after,
         coalesce(sum(t.qty) FILTER (WHERE t.ts >= a.ended), 0) AS qty_after
  FROM asked a LEFT JOIN priced t
    ON t.trade_date = a.trade_date AND t.token = a.token AND t.ts < a.ended + to_minutes(a.horizon)
  GROUP BY a.trade_date, a.stream_id, a.bucket, a.token, a.horizon, a.symbol
)
SELECT trade_date, stream_id, bucket, token, horizon, symbol, price_at, price_after,
       price_after / nullif(price_at, 0) - 1 AS price_change, trades_after, qty_after
FROM found
