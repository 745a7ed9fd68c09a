-- For each second of a break, how many of the day's break seconds have passed when it ends.
-- uses: scheduled_seconds
SELECT ent_id, sod, row_number() OVER (PARTITION BY ent_id ORDER BY sod) AS passed
FROM scheduled_seconds
WHERE kind = 'BRK'
