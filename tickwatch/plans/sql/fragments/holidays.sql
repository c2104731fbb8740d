holiday_dates AS (
  SELECT holiday,
         coalesce(
           CASE WHEN regexp_full_match(trim(holiday), '\d{1,2}-[A-Za-z]{3}-\d{4}') THEN CAST(try_strptime(trim(holiday), '%d-%b-%Y') AS DATE) END,
           CASE WHEN regexp_full_match(trim(holiday), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(trim(holiday), '%Y-%m-%d') AS DATE) END,
           CASE WHEN regexp_full_match(trim(holiday), '[A-Za-z]{3} \d{1,2}, \d{4}') THEN CAST(try_strptime(trim(holiday), '%b %d, %Y') AS DATE) END,
           CASE WHEN regexp_full_match(trim(holiday), '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(trim(holiday), '%m/%d/%Y') AS DATE) END
         ) AS holiday_date
  FROM holiday_list
)
