-- uses: decoded_report_requests
SELECT time_bucket(INTERVAL 15 MINUTE, published_at) - to_minutes(back) AS window_start, count(*) AS deliveries,
       count(DISTINCT request_id) AS requests, count(DISTINCT request_id) FILTER (NOT valid) AS bad_requests,
       count(DISTINCT request_id) FILTER (recv_email_addr IS NOT NULL) AS redirected
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM report_requests)
JOIN decoded_report_requests USING (request_id)
GROUP BY ALL
