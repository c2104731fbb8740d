WITH @raw_lines@
SELECT source_file, trade_date, stream_id, seq, msg_type, c2, c3, c4, price, qty, ts, src_seq FROM raw_lines
