-- uses: detail_report_with_stats
SELECT ent_id, row_number() OVER (PARTITION BY ent_id ORDER BY lost_s DESC, mkey)::INTEGER AS place, mkey, outliers,
       outlier_days, lost_s, lost_s / nullif(sum(lost_s) OVER (PARTITION BY ent_id), 0) AS loss_share
FROM (
    SELECT ent_id, mkey, count(*) AS outliers, count(DISTINCT report_date) AS outlier_days,
           sum(idle_s - idle_median) AS lost_s
    FROM detail_report_with_stats
    WHERE is_outlier
    GROUP BY ALL
)
QUALIFY place <= 3
