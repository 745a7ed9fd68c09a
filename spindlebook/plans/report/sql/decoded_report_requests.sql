-- uses: opened_messages
SELECT request_id, payload IS NOT NULL AS valid,
       TRY_CAST('0' || regexp_extract(payload ->> '$.ent_id', '^ *([0-9]+)', 1) AS BIGINT) AS ent_id,
       TRY_CAST(regexp_extract(payload ->> '$.report_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS report_date,
       payload ->> '$.recv_email_addr' AS recv_email_addr,
       strftime(local_time, '%Y-%m-%d %H:%M:%S.%g') AS published_local
FROM opened_messages
WHERE kind = 'request'
