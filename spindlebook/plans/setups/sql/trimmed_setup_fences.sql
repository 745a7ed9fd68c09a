-- uses: detail_report, multiplier
WITH RECURSIVE states AS (
    SELECT ent_id, report_date, lot, count(*) AS n, list(idle_s) AS kept_values, -1 AS rounds, NULL::DOUBLE AS fence,
           false AS settled
    FROM detail_report
    WHERE first_flag IS NULL AND lot IS NOT NULL AND idle_s IS NOT NULL
    GROUP BY ent_id, report_date, lot
    UNION ALL
    SELECT ent_id, report_date, lot, n, [v FOR v IN kept_values IF v <= next_fence OR next_fence <= 0], rounds + 1,
           next_fence, list_max(kept_values) <= next_fence OR next_fence <= 0
    FROM (
        SELECT *, list_aggregate(kept_values, 'quantile_cont', 0.25) AS q1,
               list_aggregate(kept_values, 'quantile_cont', 0.75) AS q3,
               q3 + (SELECT greatest(k, 0) FROM multiplier) * (q3 - q1) AS next_fence
        FROM states
        WHERE NOT settled
    )
)
SELECT ent_id, report_date, lot, n, len(kept_values) AS kept, rounds, fence AS final_fence,
       list_avg(kept_values) AS kept_mean, list_max(kept_values) AS kept_max
FROM states
WHERE settled
