-- uses: detail_report
WITH totals AS (
    SELECT ent_id, report_date, mkey, sum(machining_s)::BIGINT AS machining_s,
           sum(setup_s) FILTER (first_flag IS NULL)::BIGINT AS setup_s
    FROM detail_report
    GROUP BY ALL
),
spelled AS (
    SELECT *,
           [CASE WHEN s IS NOT NULL THEN concat_ws(
                ' ', nullif(s // 3600, 0) || '시간', nullif(s % 3600 // 60, 0) || '분', nullif(s % 60, 0) || '초'
            ) END
            FOR s IN [CASE WHEN t < 0 THEN (t % 3600 + 3600) % 3600 ELSE t END FOR t IN [machining_s, setup_s]]
           ] AS texts
    FROM totals
)
SELECT * EXCLUDE (texts), texts[1] AS machining_text, texts[2] AS setup_text
FROM spelled
