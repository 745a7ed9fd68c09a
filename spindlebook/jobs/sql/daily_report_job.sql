-- uses: decoded_report_requests, enterprise_settings, report_backfill
WITH answered AS (
    SELECT *, coalesce(recv_email_addr, recipients) AS to_header,
           CASE WHEN NOT valid THEN 'bad_request'
                WHEN ent_name IS NULL THEN 'unknown_enterprise'
                WHEN to_header IS NULL THEN 'no_recipient'
                WHEN detail_rows IS NULL THEN 'no_data'
                ELSE 'ok' END AS reason
    FROM decoded_report_requests
    LEFT JOIN enterprise_settings USING (ent_id)
    LEFT JOIN report_backfill USING (ent_id, report_date)
)
SELECT request_id, ent_id, report_date, 200 AS status, reason,
       to_header, summary_rows, detail_rows, break_rows, outliers
FROM answered
WHERE reason = 'ok'
UNION ALL BY NAME
SELECT request_id, ent_id, report_date, CASE WHEN valid THEN 204 ELSE 400 END AS status, reason
FROM answered
WHERE reason <> 'ok'
