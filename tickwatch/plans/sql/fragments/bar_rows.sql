bar_rows AS (
  SELECT DISTINCT timezone('UTC', bucket) AS bucket, token, row_count, sum_qty, qty_weighted_price, symbol,
         row_count_buy, row_count_sell, trade_date, stream_id, batch_id
  FROM bar_log
),
merged_bars AS (
  SELECT trade_date, stream_id, bucket, token,
         CASE WHEN count(DISTINCT upper(trim(symbol))) = 1 THEN min(upper(trim(symbol))) END AS symbol,
         sum(row_count) AS row_count, sum(sum_qty) AS sum_qty,
         CAST(CASE WHEN sum(sum_qty) FILTER (WHERE qty_weighted_price IS NOT NULL) <> 0
                   THEN sum(CAST(sum_qty AS HUGEINT) * qty_weighted_price) FILTER (WHERE qty_weighted_price IS NOT NULL)
                        // sum(sum_qty) FILTER (WHERE qty_weighted_price IS NOT NULL) END AS BIGINT) AS qty_weighted_price,
         sum(row_count_buy) AS row_count_buy, sum(row_count_sell) AS row_count_sell, count(*) AS n_parts
  FROM bar_rows GROUP BY trade_date, stream_id, bucket, token
)
