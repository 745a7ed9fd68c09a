-- uses: detail_report, break_clock
WITH lots AS (
    SELECT report_date, ent_id, mkey, lot, ent_name,
           arg_min_null(machine_name, start_ts) AS machine_name, arg_min_null(program, start_ts) AS program,
           count(*) AS parts_made, min(start_ts) AS work_start, max(end_ts) AS work_end,
           floor(epoch(min(start_ts)))::BIGINT AS start_s, floor(epoch(max(end_ts)))::BIGINT AS end_s,
           sum(machining_s)::BIGINT AS net_load_s, sum(active_s)::BIGINT AS net_active_s,
           avg(machining_s) AS avg_machining_s, avg(active_s) AS avg_active_s, avg(wait_s) AS avg_wait_s,
           avg(setup_s) FILTER (first_flag IS NULL) AS avg_setup_s,
           avg(cycle_s) FILTER (first_flag IS NULL) AS actual_cycle_s
    FROM (FROM detail_report QUALIFY seq = min(seq) OVER (PARTITION BY ent_id, mkey, start_ts))
    GROUP BY ALL
)
SELECT report_date, l.ent_id, mkey, lot, ent_name, machine_no, machine_name, program, parts_made, work_start, work_end,
       CASE WHEN end_s > start_s THEN
           (end_s // 86400 - start_s // 86400) * coalesce(per_day, 0) + coalesce(b.passed, 0) - coalesce(a.passed, 0)
       END AS break_s,
       end_s - start_s - break_s AS net_work_s, net_load_s, net_active_s,
       net_work_s - net_active_s AS down_vs_work_s, net_load_s - net_active_s AS down_vs_load_s,
       CASE WHEN net_work_s > 0 THEN net_active_s / net_work_s END AS util_vs_work,
       CASE WHEN net_load_s > 0 THEN net_active_s / net_load_s END AS util_vs_load,
       avg_machining_s, avg_active_s, avg_setup_s, avg_wait_s, actual_cycle_s,
       NOT EXISTS (FROM lot_summary s WHERE s.ent_id = l.ent_id AND s.report_date = l.report_date) AS fills_gap
FROM lots l
JOIN machines USING (mkey)
LEFT JOIN (SELECT ent_id, count(*) AS per_day FROM break_clock GROUP BY ALL) USING (ent_id)
ASOF LEFT JOIN break_clock a ON a.ent_id = l.ent_id AND start_s % 86400 > a.sod
ASOF LEFT JOIN break_clock b ON b.ent_id = l.ent_id AND end_s % 86400 > b.sod
