WITH spans AS (
    SELECT mkey, floor(epoch(start_ts))::BIGINT AS start_s, floor(epoch(end_ts))::BIGINT AS end_s, min(seq) AS seq
    FROM cycles
    WHERE end_s > start_s
    GROUP BY ALL
)
SELECT c.seq, c.mkey, o.seq AS other_seq, least(c.end_s, o.end_s) - c.start_s AS overlap_s
FROM spans c
JOIN spans o ON o.mkey = c.mkey AND o.start_s <= c.start_s AND o.end_s > c.start_s
WHERE o.start_s < c.start_s OR o.seq < c.seq
QUALIFY row_number() OVER (PARTITION BY c.seq ORDER BY o.end_s DESC, o.seq) = 1
