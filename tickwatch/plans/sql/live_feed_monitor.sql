WITH @grown_lines@,
pieces AS (
  SELECT *, CAST(strptime(regexp_extract(source_file, '^DUMP_(\d{8})_', 1), '%Y%m%d') AS DATE) AS trade_date,
         CAST(regexp_extract(source_file, '^DUMP_\d{8}_(\d{6})\.', 1) AS INTEGER) - 73000 AS stream_id,
         len(piece) - len(replace(piece, chr(10), '')) AS n_ends
  FROM (SELECT DISTINCT source_file, piece_no, read_at, piece FROM dump_pieces) AS p
),
counted_pieces AS (
  SELECT *, sum(n_ends) OVER (PARTITION BY source_file ORDER BY piece_no) AS last_place, time_bucket(INTERVAL 5 minute, read_at) AS window_start
  FROM pieces
  WHERE isodow(trade_date) < 6 AND trade_date NOT IN (SELECT holiday_date FROM holiday_dates WHERE holiday_date IS NOT NULL)
),
readable AS (SELECT source_file, place, make_timestamp(ts_ns // 1000 + 315532800000000) AS ts FROM read_lines),
minutes AS (SELECT source_file, place, src_seq, time_bucket(INTERVAL 1 minute, ts) AS minute FROM grown_lines),
late AS (
  SELECT source_file, place FROM minutes
  QUALIFY minute < max(minute) OVER (PARTITION BY source_file ORDER BY src_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
line_facts AS (
  SELECT p.source_file, p.window_start, r.place IS NULL AS unreadable, t.place IS NOT NULL AS late,
         floor(epoch_us(p.read_at) / 1e6 - epoch_us(r.ts) / 1e6) AS delay
  FROM split_lines l
  JOIN counted_pieces p ON p.source_file = l.source_file AND l.place > p.last_place - p.n_ends AND l.place <= p.last_place
  LEFT JOIN readable r ON r.source_file = l.source_file AND r.place = l.place
  LEFT JOIN late t ON t.source_file = l.source_file AND t.place = l.place
),
windows AS (
  SELECT source_file, trade_date, stream_id, window_start FROM counted_pieces
  UNION
  SELECT source_file, trade_date, stream_id, trade_date + to_minutes(555 + 5 * i) FROM counted_pieces, range(75) r(i)
),
figures AS (
  SELECT source_file, window_start, count(*) AS n_lines, count(*) FILTER (unreadable) AS n_unreadable, count(*) FILTER (late) AS n_late,
         CAST(max(delay) AS BIGINT) AS longest_delay
  FROM line_facts GROUP BY source_file, window_start
)
SELECT w.source_file, w.trade_date, w.stream_id, w.window_start, coalesce(n_lines, 0) AS n_lines, coalesce(n_unreadable, 0) AS n_unreadable,
       coalesce(n_late, 0) AS n_late, longest_delay, n_lines IS NULL AS is_silent
FROM windows w LEFT JOIN figures f ON f.source_file = w.source_file AND f.window_start = w.window_start
