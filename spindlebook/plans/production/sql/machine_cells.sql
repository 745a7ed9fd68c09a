-- uses: detail_report
WITH RECURSIVE visits AS (
    SELECT DISTINCT ent_id, mkey, lot FROM detail_report
),
links AS (
    SELECT DISTINCT ent_id, a.mkey, b.mkey AS other FROM visits a JOIN visits b USING (ent_id, lot)
),
reached AS (
    SELECT ent_id, mkey, mkey AS origin FROM visits
    UNION
    SELECT ent_id, other, origin FROM reached JOIN links USING (ent_id, mkey)
),
members AS (
    SELECT ent_id, mkey, min(origin) AS cell_id FROM reached GROUP BY ALL
)
SELECT DISTINCT ent_id, mkey, cell_id, count(DISTINCT mkey) OVER cell AS cell_size,
       count(DISTINCT lot) OVER cell AS cell_lots
FROM members
JOIN visits USING (ent_id, mkey)
WINDOW cell AS (PARTITION BY ent_id, cell_id)
