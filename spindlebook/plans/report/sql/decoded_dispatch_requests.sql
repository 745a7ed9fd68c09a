-- uses: opened_messages, subscriber_list
SELECT request_id, payload IS NOT NULL AS valid, local_time::DATE AS local_today,
       CASE payload ->> '$.report_date'
           WHEN '0000-00-00' THEN strftime(local_today - 1, '%Y-%m-%d')
           ELSE payload ->> '$.report_date'
       END AS report_date,
       payload ->> '$.only_receive_email' AS only_receive_email,
       CASE WHEN valid THEN (SELECT count(*) FROM subscriber_list) ELSE 0 END AS subscribers
FROM opened_messages
WHERE kind = 'dispatch'
