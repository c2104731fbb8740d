WITH @holidays@, @file_days@
SELECT trade_date, weekday, is_holiday, weekday < 5 AND NOT is_holiday AS is_trading_day FROM day_flags
