WITH @baseline@
SELECT CAST(w.width AS INTEGER) AS width, b.symbol,
       2 * (b.normean_quantity // w.f) AS normean_quantity, 2 * (b.normean_trd // w.f) AS normean_trd
FROM baseline b, (VALUES (1, 375), (5, 75)) AS w(width, f)
