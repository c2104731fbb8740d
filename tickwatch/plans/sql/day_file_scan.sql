WITH @clean_lines@
SELECT source_file, trade_date, stream_id, seq, msg_type, token, side, price, qty, ts FROM clean_lines
WHERE regexp_full_match(source_file, 'DUMP_20231227_\d{6}\.csv_Clean')
