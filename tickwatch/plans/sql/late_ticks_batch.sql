WITH @clean_lines@, @master@, @on_time@
SELECT source_file, seq, msg_type, token, ts, bucket, newest_before AS newest_bucket FROM judged WHERE bucket < newest_before
