-- The lines of all requested reports, without the path at which each report is exported.
-- uses: daily_report_job, summary_reader_export, detail_reader_export, detail_layout, detail_report_with_stats
-- uses: break_reader_export
WITH requested AS (
    SELECT ent_id, report_date, count(*) AS messages FROM daily_report_job WHERE status = 200 GROUP BY ALL
),
lines AS (
    SELECT 'summary' AS section, * FROM summary_reader_export
    UNION ALL BY NAME
    SELECT 'detail' AS section, e.* REPLACE (e.machine_no::VARCHAR AS machine_no), is_lot_shaded, is_outlier
    FROM detail_reader_export e
    JOIN detail_layout USING (ent_id, report_date, row_no)
    JOIN detail_report_with_stats USING (ent_id, report_date, row_no)
    UNION ALL BY NAME
    SELECT 'breaks' AS section, ent_id, report_date, row_no, ent_name, start_time AS break_start, end_time AS break_end
    FROM break_reader_export
    JOIN requested USING (ent_id)
)
SELECT ent_id, report_date, section, row_no, messages, row_no % 2 = 1 AS is_striped, is_lot_shaded, is_outlier,
       lines.* EXCLUDE (ent_id, report_date, section, row_no, is_lot_shaded, is_outlier)
FROM lines
JOIN requested USING (ent_id, report_date)
