WITH @master@, @baseline@,
master_symbols AS (SELECT DISTINCT symbol FROM master),
stock_symbols AS (SELECT DISTINCT symbol FROM baseline_rows WHERE symbol IS NOT NULL),
symbols AS (SELECT symbol FROM master_symbols UNION SELECT symbol FROM stock_symbols)
SELECT s.symbol, ms.symbol IS NOT NULL AS in_master,
       CASE WHEN ms.symbol IS NULL THEN 'no_master'
            WHEN ss.symbol IS NULL THEN 'missing'
            WHEN b.symbol IS NULL THEN 'conflict'
            WHEN b.normean_trd IS NULL THEN 'null_trades'
            WHEN b.normean_trd = 0 THEN 'zero_trades'
            WHEN coalesce(b.normean_quantity, 0) = 0 THEN 'zero_quantity'
            ELSE 'ok' END AS status
FROM symbols s
LEFT JOIN master_symbols ms ON ms.symbol = s.symbol
LEFT JOIN stock_symbols ss ON ss.symbol = s.symbol
LEFT JOIN baseline b ON b.symbol = s.symbol
