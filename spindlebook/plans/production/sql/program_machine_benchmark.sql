SELECT *, min(median_ms) OVER same_program AS best_median_ms, median_ms / best_median_ms AS slowdown,
       rank() OVER (same_program ORDER BY median_ms) AS place
FROM (
    SELECT ent_code, program, mkey, count(*) AS n_cycles, median(period_ms) AS median_ms
    FROM cycles
    WHERE ent_code IS NOT NULL AND program IS NOT NULL AND mkey IS NOT NULL AND period_ms > 0
    GROUP BY ALL
)
WINDOW same_program AS (PARTITION BY ent_code, program)
QUALIFY count(*) OVER same_program > 1
