WITH s AS (SELECT DISTINCT source_file, seq FROM raw_ticks WHERE seq IS NOT NULL),
p AS (SELECT source_file, seq, lag(seq) OVER (PARTITION BY source_file ORDER BY seq) AS prev_seq FROM s)
SELECT source_file, prev_seq, seq AS next_seq, seq - prev_seq - 1 AS n_skipped FROM p WHERE seq - prev_seq > 1
