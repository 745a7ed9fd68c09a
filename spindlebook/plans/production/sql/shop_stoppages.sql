-- uses: cycle_spans, scheduled_seconds
WITH gaps AS (
    SELECT ent_id, second AS start_s, lead(second) OVER timeline AS end_s
    FROM (SELECT ent_code, unnest([start_s, end_s]) AS second, unnest([1, -1]) AS step FROM cycle_spans)
    JOIN enterprises USING (ent_code)
    GROUP BY ent_id, second
    WINDOW timeline AS (PARTITION BY ent_id ORDER BY second)
    QUALIFY sum(sum(step)) OVER timeline = 0 AND end_s IS NOT NULL
),
clock AS (
    SELECT ent_id, sod, row_number() OVER (PARTITION BY ent_id ORDER BY sod) AS passed
    FROM (
        SELECT ent_id, sod FROM scheduled_seconds WHERE kind = 'WRK'
        EXCEPT
        SELECT ent_id, sod FROM scheduled_seconds WHERE kind = 'BRK'
    )
)
SELECT g.ent_id, DATE '0001-01-01' + to_seconds(start_s) AS gap_start,
       DATE '0001-01-01' + to_seconds(end_s) AS gap_end, end_s - start_s AS gap_s,
       (end_s // 86400 - start_s // 86400) * per_day + coalesce(b.passed, 0) - coalesce(a.passed, 0) AS working_s
FROM gaps g
JOIN (SELECT ent_id, count(*) AS per_day FROM clock GROUP BY ALL) USING (ent_id)
ASOF LEFT JOIN clock a ON a.ent_id = g.ent_id AND start_s % 86400 > a.sod
ASOF LEFT JOIN clock b ON b.ent_id = g.ent_id AND end_s % 86400 > b.sod
WHERE working_s >= 1800
