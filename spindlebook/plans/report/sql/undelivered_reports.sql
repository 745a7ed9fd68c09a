-- uses: report_backfill, daily_report_job, scheduled_report_run
WITH sends AS (
    SELECT j.ent_id, j.report_date, recv_email_addr IS NOT NULL AS redirected
    FROM daily_report_job j JOIN decoded_report_requests USING (request_id)
    WHERE status = 200
    UNION ALL
    SELECT j.ent_id, j.report_date, only_receive_email IS NOT NULL
    FROM scheduled_report_run j JOIN decoded_dispatch_requests USING (request_id)
    WHERE status = 200
)
SELECT ent_id, report_date,
       CASE WHEN recipients IS NULL THEN 'no_recipient'
            WHEN count(redirected) > 0 THEN 'redirected_only'
            ELSE 'never_requested' END AS reason,
       count(redirected) AS redirected_sends, detail_rows
FROM report_backfill
JOIN enterprise_settings USING (ent_id)
LEFT JOIN sends USING (ent_id, report_date)
GROUP BY ent_id, report_date, recipients, detail_rows
HAVING count(*) FILTER (NOT redirected) = 0
