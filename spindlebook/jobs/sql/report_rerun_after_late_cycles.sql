-- uses: detail_report_with_stats, multiplier
WITH late AS (
    SELECT seq
    FROM cycles
    WHERE ent_code IS NOT NULL
    QUALIFY max(start_ts) OVER (PARTITION BY ent_code ORDER BY seq) > start_ts + INTERVAL 12 HOUR
),
on_time AS (
    SELECT ent_id, report_date, lot, seq,
           CASE WHEN lot IS NOT NULL AND seq > min(seq) OVER (PARTITION BY ent_id, report_date, mkey)
                THEN idle_s END AS setup
    FROM detail_report
    ANTI JOIN late USING (seq)
),
first_run AS (
    SELECT ent_id, seq, quantile_cont(setup, 0.25) OVER lot_day AS q1, quantile_cont(setup, 0.75) OVER lot_day AS q3,
           q3 + k * (q3 - q1) AS fence, coalesce(setup > fence AND fence > 0, false) AS was_outlier
    FROM (SELECT *, (SELECT k FROM multiplier) AS k FROM on_time)
    WINDOW lot_day AS (PARTITION BY ent_id, report_date, lot)
)
SELECT ent_id, report_date, count(was_outlier) AS rows_before, count(*) AS rows_after,
       count(*) FILTER (was_outlier) AS outliers_before, count(*) FILTER (is_outlier) AS outliers_after,
       count(*) FILTER (was_outlier <> is_outlier) AS flags_changed
FROM detail_report_with_stats
LEFT JOIN first_run USING (ent_id, seq)
GROUP BY ALL
HAVING rows_after > rows_before
