WITH @alert_rows@,
marked AS (
  SELECT *, bucket > max(bucket) OVER (PARTITION BY trade_date, token ORDER BY bucket RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 microsecond PRECEDING) + INTERVAL 5 minute AS apart
  FROM alert_rows
),
starts AS (
  SELECT DISTINCT trade_date, token, bucket FROM marked WHERE coalesce(apart, true)
),
numbered AS (
  SELECT a.*, (SELECT count(*) FROM starts s WHERE s.trade_date = a.trade_date AND s.token = a.token AND s.bucket <= a.bucket) AS episode_no FROM alert_rows a
),
minutes AS (
  SELECT trade_date, token, episode_no, bucket, sum(row_count) AS n,
         CASE WHEN sum(sum_qty) FILTER (qty_weighted_price IS NOT NULL) <> 0
              THEN sum(CAST(sum_qty AS HUGEINT) * qty_weighted_price) // sum(sum_qty) FILTER (qty_weighted_price IS NOT NULL) END AS price
  FROM numbered GROUP BY ALL
),
ends AS (
  SELECT trade_date, token, episode_no, first(bucket ORDER BY n DESC, bucket) AS peak_bucket, first(price ORDER BY bucket) AS first_price, last(price ORDER BY bucket) AS last_price
  FROM minutes GROUP BY ALL
)
SELECT trade_date, token, episode_no, CASE WHEN count(DISTINCT upper(trim(symbol))) = 1 THEN min(upper(trim(symbol))) END AS symbol,
       min(bucket) AS first_bucket, max(bucket) AS last_bucket, count(*) AS n_alerts, sum(row_count) AS row_count, sum(sum_qty) AS sum_qty,
       sum(row_count_buy) AS row_count_buy, sum(row_count_sell) AS row_count_sell, any_value(peak_bucket) AS peak_bucket,
       any_value(first_price) AS first_price, any_value(last_price) AS last_price
FROM numbered JOIN ends USING (trade_date, token, episode_no)
GROUP BY trade_date, token, episode_no
