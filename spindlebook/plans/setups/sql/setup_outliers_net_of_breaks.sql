-- uses: setup_outliers, break_clock
SELECT o.ent_id, report_date, seq, idle_s, idle_fence,
       (end_s // 86400 - start_s // 86400) * coalesce(per_day, 0) + coalesce(b.passed, 0) - coalesce(a.passed, 0)
           AS break_s,
       idle_s - break_s AS net_idle_s, net_idle_s > idle_fence AS still_outlier
FROM (SELECT *, floor(epoch(start_ts))::BIGINT AS end_s, end_s - idle_s AS start_s FROM setup_outliers) o
LEFT JOIN (SELECT ent_id, count(*) AS per_day FROM break_clock GROUP BY ALL) USING (ent_id)
ASOF LEFT JOIN break_clock a ON a.ent_id = o.ent_id AND start_s % 86400 > a.sod
ASOF LEFT JOIN break_clock b ON b.ent_id = o.ent_id AND end_s % 86400 > b.sod
