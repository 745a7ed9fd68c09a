SELECT ent_id, ent_name, start_sod, end_sod,
       row_number() OVER (PARTITION BY ent_id ORDER BY start_sod NULLS FIRST, end_sod NULLS FIRST) AS row_no,
       row_no % 2 = 1 AS is_striped
FROM work_times
LEFT JOIN enterprises USING (ent_id)
WHERE kind = 'BRK' AND ent_id IS NOT NULL
