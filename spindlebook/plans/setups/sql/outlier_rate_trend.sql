-- uses: detail_report_with_stats
WITH days AS (
    SELECT ent_id, report_date, count(idle_s) FILTER (idle_fence > 0) AS judged,
           count(*) FILTER (is_outlier) AS outliers
    FROM detail_report_with_stats
    GROUP BY ALL
)
SELECT *, outliers / nullif(judged, 0) AS rate,
       (SELECT sum(outliers) / nullif(sum(judged), 0) FROM days o
        WHERE o.ent_id = d.ent_id AND d.report_date - o.report_date BETWEEN 0 AND 6) AS rate_7d,
       (SELECT sum(outliers) / nullif(sum(judged), 0) FROM days o
        WHERE o.ent_id = d.ent_id AND d.report_date - o.report_date BETWEEN 7 AND 13) AS rate_prior_7d
FROM days d
