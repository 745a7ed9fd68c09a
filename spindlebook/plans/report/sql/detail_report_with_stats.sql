-- uses: detail_report, lot_setup_stats
SELECT d.* EXCLUDE (row_no), s.* EXCLUDE (ent_id, report_date, lot, n),
       coalesce(idle_s > idle_fence AND idle_fence > 0, false) AS is_outlier, row_no
FROM detail_report d
LEFT JOIN lot_setup_stats s
    ON s.ent_id = d.ent_id AND s.report_date = d.report_date AND s.lot = CASE WHEN first_flag IS NULL THEN d.lot END
