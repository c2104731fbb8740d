WITH @raw_lines@
SELECT source_file, trade_date, stream_id, seq, msg_type, token, side, price, qty, ts, src_seq FROM raw_lines
