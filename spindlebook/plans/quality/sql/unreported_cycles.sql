SELECT *
FROM (
    SELECT seq, ent_code, mkey, start_ts,
           CASE WHEN start_ts IS NULL THEN 'no_start'
                WHEN start_ts::TIME > TIME '23:59:59' THEN 'day_edge'
                WHEN NOT EXISTS (FROM enterprises e WHERE e.ent_code = c.ent_code) THEN 'unknown_code'
                WHEN NOT EXISTS (FROM machines m WHERE m.mkey = c.mkey) THEN 'unknown_machine'
                WHEN NOT EXISTS (FROM enterprises e WHERE e.ent_code = c.ent_code AND ent_name IS NOT NULL)
                    THEN 'no_name'
                WHEN NOT EXISTS (
                    FROM enterprises e JOIN lot_summary USING (ent_id)
                    WHERE e.ent_code = c.ent_code AND e.ent_name IS NOT NULL AND report_date = c.start_date
                ) THEN 'no_summary' END AS reason
    FROM (SELECT *, start_ts::DATE AS start_date FROM cycles) c
)
WHERE reason IS NOT NULL
