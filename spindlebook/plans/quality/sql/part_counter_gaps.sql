SELECT seq, mkey, lot, part_count, lag(seq) OVER timeline AS previous_seq,
       lag(part_count) OVER timeline AS previous_count,
       CASE WHEN part_count > previous_count + 1 THEN 'gap'
            WHEN part_count < previous_count THEN 'reset' END AS finding,
       CASE WHEN finding = 'gap' THEN part_count - previous_count - 1 END AS n_missing
FROM cycles
WHERE mkey IS NOT NULL AND lot IS NOT NULL AND part_count IS NOT NULL AND start_ts IS NOT NULL
WINDOW timeline AS (PARTITION BY mkey, lot ORDER BY start_ts, seq)
QUALIFY finding IS NOT NULL
