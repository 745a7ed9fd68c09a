-- uses: detail_report, multiplier
WITH taken AS (
    SELECT ent_id, mkey, program, report_date, idle_s
    FROM detail_report
    WHERE first_flag IS NULL AND program IS NOT NULL AND idle_s IS NOT NULL
),
baselines AS (
    SELECT ent_id, mkey, program, d.report_date, count(*) AS earlier_n, median(idle_s) AS baseline_median,
           quantile_cont(idle_s, 0.25) AS q1, quantile_cont(idle_s, 0.75) AS q3,
           q3 + (SELECT k FROM multiplier) * (q3 - q1) AS baseline_fence
    FROM (SELECT DISTINCT * EXCLUDE (idle_s) FROM taken) d
    JOIN taken t USING (ent_id, mkey, program)
    WHERE d.report_date - t.report_date BETWEEN 1 AND 7
    GROUP BY ent_id, mkey, program, d.report_date
)
SELECT ent_id, mkey, program, report_date, count(*) AS n, median(idle_s) AS day_median,
       coalesce(earlier_n, 0) AS baseline_n, baseline_median, baseline_fence,
       count(*) FILTER (idle_s > baseline_fence AND baseline_fence > 0) AS outliers
FROM taken
LEFT JOIN baselines USING (ent_id, mkey, program, report_date)
GROUP BY ALL
