-- uses: report_backfill, enterprise_settings
WITH addresses AS (
    SELECT DISTINCT ent_id,
           translate(trim(piece, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM (SELECT ent_id, unnest(string_split(recipients, ', ')) AS piece FROM enterprise_settings)
)
SELECT address, report_date, count(*) AS n_reports, sum(detail_rows)::BIGINT AS detail_rows,
       sum(outliers)::BIGINT AS outliers, first(ent_id ORDER BY outliers DESC, ent_id) AS worst_ent_id
FROM report_backfill
JOIN addresses USING (ent_id)
WHERE address <> ''
GROUP BY ALL
