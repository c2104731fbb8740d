file_days AS (
  SELECT DISTINCT CAST(strptime(regexp_extract(source_file, '^DUMP_(\d{8})_', 1), '%Y%m%d') AS DATE) AS trade_date
  FROM (SELECT source_file FROM clean_ticks UNION SELECT source_file FROM raw_ticks) AS f
),
day_flags AS (
  SELECT d.trade_date, CAST(isodow(d.trade_date) - 1 AS INTEGER) AS weekday,
         d.trade_date IN (SELECT holiday_date FROM holiday_dates WHERE holiday_date IS NOT NULL) AS is_holiday
  FROM file_days d
)
