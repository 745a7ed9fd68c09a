-- uses: decoded_report_requests, detail_report
SELECT request_id, ent_id, report_date, local_time AS asked_at, count(*) AS detail_rows,
       count(*) FILTER (end_ts > local_time) AS missed_rows, max(end_ts) AS complete_at
FROM decoded_report_requests
JOIN (SELECT * FROM opened_messages WHERE kind = 'request') USING (request_id)
JOIN detail_report USING (ent_id, report_date)
GROUP BY ALL
HAVING missed_rows > 0
