-- uses: registrations
SELECT row_number() OVER (ORDER BY ent_id NULLS FIRST, ent_name NULLS FIRST) AS row_no, ent_id, ent_name
FROM registrations
WHERE recipients IS NOT NULL
