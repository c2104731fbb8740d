WITH @alert_rows@
SELECT trade_date, token,
       CASE WHEN sum(row_count_sell) <> 0 THEN CAST(sum(row_count_buy) AS DOUBLE) / sum(row_count_sell) END AS factor_buy
FROM alert_rows GROUP BY trade_date, token
