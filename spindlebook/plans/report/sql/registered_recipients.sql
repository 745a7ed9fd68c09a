-- uses: registrations
SELECT row_number() OVER (ORDER BY ent_id NULLS FIRST, ent_name NULLS FIRST, recipients NULLS FIRST) AS row_no, *
FROM registrations
