-- uses: queued_requests
SELECT *,
       to_base64(encode(CASE WHEN recv_email_addr IS NULL
           THEN json_object('ent_id', ent_id, 'report_date', report_date)
           ELSE json_object('ent_id', ent_id, 'report_date', report_date, 'recv_email_addr', recv_email_addr)
       END::VARCHAR)) AS data
FROM queued_requests
