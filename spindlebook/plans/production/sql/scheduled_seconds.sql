-- Every second of the day that lies in one of an enterprise's intervals, once per kind.
SELECT DISTINCT ent_id, kind,
       unnest(range(start_sod, CASE WHEN end_sod < start_sod THEN end_sod + 86400 ELSE end_sod END)) % 86400 AS sod
FROM work_times
WHERE start_sod BETWEEN 0 AND 86400 AND end_sod BETWEEN 0 AND 86400
