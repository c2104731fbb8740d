SELECT DISTINCT source_file, src_seq, seq, msg_type, c2, c3, c4, price, qty, r1, r2, r3, ts_ns,
       CAST(strptime(regexp_extract(source_file, '^DUMP_(\d{8})_', 1), '%Y%m%d') AS DATE) AS trade_date,
       CAST(regexp_extract(source_file, '^DUMP_\d{8}_(\d{6})\.', 1) AS INTEGER) - 73000 AS stream_id
FROM raw_ticks
