-- uses: detail_report_with_stats, summary_report, break_report
SELECT ent_id, report_date, summary_rows, count(*) AS detail_rows, coalesce(breaks, 0) AS break_rows,
       count(*) FILTER (is_outlier) AS outliers, arg_min(seq, row_no) AS top_seq, arg_max(seq, row_no) AS bottom_seq
FROM detail_report_with_stats
JOIN (SELECT ent_id, report_date, count(*) AS summary_rows FROM summary_report GROUP BY ALL) USING (ent_id, report_date)
LEFT JOIN (SELECT ent_id, count(*) AS breaks FROM break_report GROUP BY ALL) USING (ent_id)
WHERE ent_name IS NOT NULL
GROUP BY ALL
