-- uses: detail_report
WITH active AS (
    SELECT DISTINCT ent_id, mkey, report_date, report_date AS active_on FROM detail_report
),
calendar AS (
    SELECT *, max(active_on) OVER (PARTITION BY ent_id, mkey ORDER BY report_date) AS last_active_date
    FROM (SELECT DISTINCT ent_id, mkey FROM active)
    JOIN (SELECT DISTINCT ent_id, report_date FROM active) USING (ent_id)
    LEFT JOIN active USING (ent_id, mkey, report_date)
)
SELECT ent_id, mkey, report_date, last_active_date,
       row_number() OVER (PARTITION BY ent_id, mkey, last_active_date ORDER BY report_date) AS silent_days
FROM calendar
WHERE last_active_date < report_date
