-- uses: break_report
SELECT ent_id, row_no, ent_name, to_seconds(start_sod)::VARCHAR AS start_time, to_seconds(end_sod)::VARCHAR AS end_time
FROM break_report
