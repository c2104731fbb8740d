WITH @holidays@
SELECT holiday_date, count(*) AS n_entries FROM holiday_dates WHERE holiday_date IS NOT NULL GROUP BY holiday_date
