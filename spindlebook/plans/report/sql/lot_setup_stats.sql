-- uses: detail_report, multiplier
SELECT *, idle_q3 - idle_q1 AS idle_iqr, idle_q3 + (SELECT k FROM multiplier) * (idle_q3 - idle_q1) AS idle_fence
FROM (
    SELECT ent_id, report_date, lot, count(idle_s) AS n, avg(idle_s) AS idle_mean, median(idle_s) AS idle_median,
           stddev_samp(idle_s) AS idle_std, min(idle_s)::DOUBLE AS idle_min, quantile_cont(idle_s, 0.25) AS idle_q1,
           quantile_cont(idle_s, 0.5) AS idle_q2, quantile_cont(idle_s, 0.75) AS idle_q3,
           max(idle_s)::DOUBLE AS idle_max
    FROM detail_report
    WHERE lot IS NOT NULL AND first_flag IS NULL
    GROUP BY ALL
)
