WITH @grown_lines@, @master@, @baseline@,
live AS (
  SELECT * FROM (
    WITH clean_lines AS (
      SELECT * FROM grown_lines
      QUALIFY time_bucket(INTERVAL 1 minute, ts) >= coalesce(max(time_bucket(INTERVAL 1 minute, ts)) OVER (PARTITION BY source_file ORDER BY src_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), TIMESTAMP '0001-01-01')
    ),
    @bars1@
    SELECT * FROM closed1
  ) AS on_time
),
final AS (
  SELECT * FROM (WITH clean_lines AS (SELECT * FROM grown_lines), @bars1@ SELECT * FROM bars1) AS all_lines
)
SELECT f.trade_date, f.stream_id, f.bucket, f.token, f.symbol, f.row_count, f.sum_qty, f.qty_weighted_price, f.row_count_buy, f.row_count_sell,
       CASE WHEN l.token IS NULL THEN 'new'
            WHEN (f.row_count, f.sum_qty, f.row_count_buy, f.row_count_sell) = (l.row_count, l.sum_qty, l.row_count_buy, l.row_count_sell)
                 AND f.qty_weighted_price IS NOT DISTINCT FROM l.qty_weighted_price THEN 'same'
            ELSE 'changed' END AS status,
       coalesce(b.normean_trd // 375 > 0 AND f.row_count > 3 * (b.normean_trd // 375), false) AS is_alert,
       coalesce(b.normean_trd // 375 > 0 AND l.row_count > 3 * (b.normean_trd // 375), false) AS was_alert
FROM final f
LEFT JOIN live l ON l.source_file = f.source_file AND l.bucket = f.bucket AND l.token = f.token
LEFT JOIN baseline b ON b.symbol = f.symbol
