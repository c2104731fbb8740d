WITH @raw_lines@,
reasons AS (
  SELECT *, CASE WHEN msg_type IS NULL THEN 'no_type'
                 WHEN ts_ns IS NULL THEN 'no_time'
                 WHEN token IS NULL THEN 'bad_token'
                 WHEN msg_type <> 'T' AND side IS NULL THEN 'bad_side'
                 WHEN price IS NULL THEN 'no_price'
                 WHEN qty IS NULL THEN 'no_qty' END AS reason
  FROM raw_lines
)
SELECT source_file, src_seq, seq, msg_type, c2, c3, c4, price, qty, reason FROM reasons WHERE reason IS NOT NULL
