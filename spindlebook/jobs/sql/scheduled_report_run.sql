-- uses: queued_requests, enterprise_settings, report_backfill
WITH asked AS (
    SELECT request_id, ent_id, recv_email_addr, count(*) AS messages,
           TRY_CAST(regexp_extract(report_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS report_date
    FROM queued_requests
    GROUP BY ALL
)
SELECT request_id, ent_id, messages, report_date,
       CASE WHEN detail_rows > 0 THEN 200 ELSE 204 END AS status,
       CASE WHEN ent_name IS NULL THEN 'unknown_enterprise' WHEN detail_rows > 0 THEN 'ok' ELSE 'no_data' END AS reason,
       CASE WHEN detail_rows > 0 THEN coalesce(recv_email_addr, recipients) END AS to_header, detail_rows, outliers
FROM asked
LEFT JOIN enterprise_settings USING (ent_id)
LEFT JOIN report_backfill USING (ent_id, report_date)
