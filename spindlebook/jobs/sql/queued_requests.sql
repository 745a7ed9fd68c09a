-- What each message in the job queue asks for.
-- uses: decoded_dispatch_requests, subscriber_list
SELECT request_id, unnest((SELECT list(ent_id) FROM subscriber_list)) AS ent_id, report_date,
       only_receive_email AS recv_email_addr
FROM decoded_dispatch_requests
WHERE valid
