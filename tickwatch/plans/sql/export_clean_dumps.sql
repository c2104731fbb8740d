WITH @raw_lines@, @holidays@,
kept AS (
  SELECT * FROM raw_lines
  WHERE isodow(trade_date) < 6 AND trade_date NOT IN (SELECT holiday_date FROM holiday_dates WHERE holiday_date IS NOT NULL)
),
fields AS (
  SELECT source_file, src_seq,
         [CAST(seq AS VARCHAR), msg_type, c2, c3, c4, CAST(price AS VARCHAR), CAST(qty AS VARCHAR),
          strftime(ts, '%Y-%m-%d %H:%M:%S') || '.' || lpad(CAST(ts_ns % 1000000000 AS VARCHAR), 9, '0')] AS f
  FROM kept
)
SELECT replace(source_file, '.DAT', '.csv_Clean') AS file_name, row_number() OVER (PARTITION BY source_file ORDER BY src_seq) AS line_no,
       array_to_string(list_transform(f, lambda x: CASE WHEN regexp_matches(x, '[,"\r\n]') THEN '"' || replace(x, '"', '""') || '"' ELSE coalesce(x, '') END), ',') AS line
FROM fields
