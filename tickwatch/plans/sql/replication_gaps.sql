WITH s AS (SELECT DISTINCT source_file, src_seq FROM raw_ticks),
p AS (SELECT source_file, src_seq, coalesce(lag(src_seq) OVER (PARTITION BY source_file ORDER BY src_seq), 0) AS prev FROM s),
gaps AS (SELECT source_file, prev + 1 AS gap_start, src_seq - 1 AS gap_end FROM p WHERE src_seq - prev > 1),
failed AS (SELECT source_file, start_seq, end_seq FROM replica_increments WHERE status = 'failed'),
missing AS (
  SELECT g.source_file, g.gap_start, g.gap_end, v.v
  FROM gaps g, LATERAL (SELECT unnest(range(g.gap_start, g.gap_end + 1)) AS v) v
),
covered AS (
  SELECT m.source_file, m.gap_start, m.gap_end,
         bool_and(EXISTS (SELECT 1 FROM failed f WHERE f.source_file = m.source_file AND m.v > f.start_seq AND m.v <= f.end_seq)) AS in_failed
  FROM missing m GROUP BY m.source_file, m.gap_start, m.gap_end
)
SELECT source_file, gap_start, gap_end, gap_end - gap_start + 1 AS n_missing, in_failed FROM covered
