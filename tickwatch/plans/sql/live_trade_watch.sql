WITH @grown_lines@, @master@, @baseline@,
closed AS (
  SELECT * FROM (
    WITH clean_lines AS (
      SELECT * FROM grown_lines
      QUALIFY time_bucket(INTERVAL 1 minute, ts) >= coalesce(max(time_bucket(INTERVAL 1 minute, ts)) OVER (PARTITION BY source_file ORDER BY src_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), TIMESTAMP '0001-01-01')
    ),
    @bars1@
    SELECT CAST(1 AS INTEGER) AS width, c.*, b.normean_quantity // 375 AS normean_quantity, b.normean_trd // 375 AS normean_trd
    FROM closed1 c LEFT JOIN baseline b ON b.symbol = c.symbol
  ) AS width1
  UNION ALL
  SELECT * FROM (
    WITH clean_lines AS (
      SELECT * FROM grown_lines
      QUALIFY time_bucket(INTERVAL 5 minute, ts) >= coalesce(max(time_bucket(INTERVAL 5 minute, ts)) OVER (PARTITION BY source_file ORDER BY src_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), TIMESTAMP '0001-01-01')
    ),
    @bars5@
    SELECT CAST(5 AS INTEGER) AS width, c.*, b.normean_quantity // 75 AS normean_quantity, b.normean_trd // 75 AS normean_trd
    FROM closed5 c LEFT JOIN baseline b ON b.symbol = c.symbol
  ) AS width5
),
judged AS (
  SELECT *, coalesce(normean_trd > 0 AND row_count > 3 * normean_trd, false) AS is_alert FROM closed
),
counted AS (
  SELECT *, CASE WHEN is_alert THEN count(*) FILTER (is_alert) OVER (PARTITION BY width, trade_date, token ORDER BY bucket) END AS repeat FROM judged
)
SELECT width, trade_date, stream_id, bucket, token, symbol, row_count, sum_qty, qty_weighted_price, row_count_buy, row_count_sell,
       normean_quantity, normean_trd, is_alert, repeat,
       coalesce(is_alert AND repeat >= 4 AND row_count >= 20 AND sum_qty >= 2 * normean_quantity, false) AS on_watchlist
FROM counted
