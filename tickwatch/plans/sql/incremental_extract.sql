WITH cursors AS (
  SELECT source_file, max(end_seq) AS last_seq FROM replica_increments
  WHERE status = 'ok' AND timezone('UTC', fetched_at) <= TIMESTAMP '2024-01-03 12:00:00'
  GROUP BY source_file
),
lines AS (SELECT DISTINCT source_file, src_seq, seq, msg_type, c2, c3, c4, price, qty FROM raw_ticks)
SELECT l.* FROM lines l LEFT JOIN cursors c USING (source_file)
WHERE l.src_seq > coalesce(c.last_seq, 0)
