SELECT date_trunc('week', report_date)::DATE AS week_start,
       CASE grouping(ent_id, mkey) WHEN 0 THEN 'machine' WHEN 1 THEN 'enterprise' ELSE 'all' END AS grain,
       ent_id, mkey, count(DISTINCT report_date) AS n_days, sum(parts_made)::BIGINT AS parts_made,
       sum(net_work_s)::BIGINT AS net_work_s, sum(net_active_s)::BIGINT AS net_active_s,
       sum(net_active_s) FILTER (rated) / sum(net_work_s) FILTER (rated) AS utilisation
FROM (
    SELECT DISTINCT *, net_active_s IS NOT NULL AND net_work_s > 0 AS rated
    FROM lot_summary
    WHERE report_date IS NOT NULL AND ent_id IS NOT NULL AND mkey IS NOT NULL
)
GROUP BY week_start, ROLLUP (ent_id, mkey)
