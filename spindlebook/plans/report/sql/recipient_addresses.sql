-- uses: registrations
WITH pieces AS (
    SELECT ent_id, ent_name, list_no, unnest(addresses) AS address, generate_subscripts(addresses, 1) AS address_no
    FROM (SELECT *, row_number() OVER () AS list_no, string_split(recipients, ', ') AS addresses FROM registrations)
)
SELECT ent_id, ent_name, address_no::INTEGER AS address_no, address,
       regexp_full_match(address, '[A-Za-z0-9._%+-]+@[A-Za-z0-9._%+-]+') AS well_formed,
       row_number() OVER (
           PARTITION BY list_no,
                        translate(trim(address, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           ORDER BY address_no
       ) > 1 AS repeated
FROM pieces
UNION ALL
SELECT ent_id, ent_name, NULL, NULL, false, false FROM registrations WHERE recipients IS NULL
