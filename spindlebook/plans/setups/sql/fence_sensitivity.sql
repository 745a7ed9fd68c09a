-- uses: detail_report_with_stats
WITH tried AS (
    SELECT *, idle_q3 + k * idle_iqr AS fence, idle_s > fence AND fence > 0 AS flagged
    FROM (SELECT *, unnest([1.0, 1.5, 2.0, 3.0])::DOUBLE AS k FROM detail_report_with_stats)
)
SELECT ent_id, k, count(idle_s) FILTER (fence > 0) AS judged, count(*) FILTER (flagged) AS outliers,
       count(DISTINCT (report_date, lot)) FILTER (flagged) AS flagged_lot_days, outliers / nullif(judged, 0) AS rate
FROM tried
GROUP BY ent_id, k
