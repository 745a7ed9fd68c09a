SELECT mkey, seq, ent_code, lot, program, plan_count, part_count, start_ts, end_ts,
       count(*) OVER (PARTITION BY mkey) AS n_cycles
FROM cycles
JOIN machines USING (mkey)
WHERE start_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY mkey ORDER BY start_ts DESC, seq DESC) = 1
