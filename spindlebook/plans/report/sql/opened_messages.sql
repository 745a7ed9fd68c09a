-- Both kinds of message with their payload if it is a JSON object. DuckDB's JSON reader is laxer than the
-- library's about trailing commas and NaN, and takes the first of repeated keys; unit tests cover those cases.
WITH texts AS (
    SELECT *, try(decode(from_base64(data))) AS text
    FROM (SELECT 'request' AS kind, * FROM report_requests UNION SELECT 'dispatch', * FROM dispatch_requests)
)
SELECT kind, request_id, published_at + INTERVAL 9 HOUR AS local_time,
       CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS payload
FROM texts
