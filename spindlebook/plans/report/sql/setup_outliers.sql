-- uses: detail_report_with_stats
SELECT ent_id, report_date, seq, mkey, lot, program, start_ts, idle_s, idle_fence
FROM detail_report_with_stats
WHERE is_outlier
