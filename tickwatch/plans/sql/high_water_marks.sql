SELECT source_file,
       CAST(strptime(regexp_extract(source_file, '^DUMP_(\d{8})_', 1), '%Y%m%d') AS DATE) AS trade_date,
       CAST(regexp_extract(source_file, '^DUMP_\d{8}_(\d{6})\.', 1) AS INTEGER) - 73000 AS stream_id,
       max(src_seq) FILTER (WHERE price IS NOT NULL AND qty IS NOT NULL) AS max_src_seq,
       max(seq) AS max_seq, count(DISTINCT src_seq) AS n_lines
FROM raw_ticks GROUP BY source_file
