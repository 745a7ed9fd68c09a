-- What the estimated counts of active machines, lots and programs must come close to.
WITH covered AS (
    SELECT *, start_ts::DATE + unnest(range(window_days))::INTEGER AS work_date
    FROM (SELECT *, unnest([1, 7]) AS window_days FROM cycles WHERE ent_code IS NOT NULL AND start_ts IS NOT NULL)
)
SELECT work_date, window_days, count(*) AS n_cycles, count(DISTINCT mkey) AS n_machines,
       count(DISTINCT (ent_code, lot)) FILTER (lot IS NOT NULL) AS n_lots,
       count(DISTINCT (ent_code, program)) FILTER (program IS NOT NULL) AS n_programs
FROM covered
WHERE work_date IN (SELECT start_ts::DATE FROM covered)
GROUP BY ALL
