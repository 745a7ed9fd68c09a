-- uses: summary_report, detail_report
WITH stored AS (
    SELECT ent_id, report_date, mkey, lot, count(*) AS n, max(parts_made) AS parts_made FROM summary_report GROUP BY ALL
),
collected AS (
    SELECT ent_id, report_date, mkey, lot, count(*) AS n FROM detail_report GROUP BY ALL
)
SELECT coalesce(s.ent_id, c.ent_id) AS ent_id, coalesce(s.report_date, c.report_date) AS report_date,
       coalesce(s.mkey, c.mkey) AS mkey, coalesce(s.lot, c.lot) AS lot, coalesce(s.n, 0) AS summary_rows, parts_made,
       coalesce(c.n, 0) AS detail_rows,
       CASE WHEN s.n IS NULL THEN 'no_summary'
            WHEN c.n IS NULL THEN 'no_detail'
            WHEN s.n > 1 THEN 'repeated_summary'
            WHEN parts_made IS DISTINCT FROM c.n THEN 'count_differs' END AS finding
FROM stored s
FULL JOIN collected c
    ON s.ent_id = c.ent_id AND s.report_date = c.report_date
    AND s.mkey IS NOT DISTINCT FROM c.mkey AND s.lot IS NOT DISTINCT FROM c.lot
WHERE finding IS NOT NULL
