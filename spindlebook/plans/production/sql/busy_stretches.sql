-- Stretches between two starts or ends of a machine's cycles in which at least one of them runs.
-- uses: cycle_spans
SELECT ent_code, mkey, second AS start_s, lead(second) OVER timeline AS end_s
FROM (
    SELECT ent_code, mkey, second, sum(step) AS step
    FROM (SELECT ent_code, mkey, unnest([start_s, end_s]) AS second, unnest([1, -1]) AS step FROM cycle_spans)
    WHERE ent_code IS NOT NULL AND mkey IS NOT NULL
    GROUP BY ALL
)
WINDOW timeline AS (PARTITION BY ent_code, mkey ORDER BY second)
QUALIFY sum(step) OVER timeline > 0
