-- uses: detail_report
SELECT ent_id, row_no, report_date, ent_name, machine_no, machine_name, program, plan_count, part_count, start_ts,
       end_ts, texts[1] AS machining_time, texts[2] AS active_time, texts[3] AS setup_time, texts[4] AS wait_time,
       texts[5] AS cycle_time
FROM (
    SELECT *, [to_seconds(s)::VARCHAR FOR s IN [machining_s, active_s, setup_s, wait_s, cycle_s]] AS texts
    FROM detail_report
)
