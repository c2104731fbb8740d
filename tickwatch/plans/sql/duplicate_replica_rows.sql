WITH per_line AS (SELECT source_file, src_seq, count(*) AS copies FROM raw_ticks GROUP BY source_file, src_seq)
SELECT source_file, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_lines,
       CAST(sum(copies) - count(*) AS BIGINT) AS n_extra, count(*) FILTER (WHERE copies > 1) AS n_repeated_lines
FROM per_line GROUP BY source_file
