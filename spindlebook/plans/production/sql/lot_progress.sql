WITH taken AS (
    SELECT * FROM cycles WHERE ent_code IS NOT NULL AND lot IS NOT NULL AND mkey IS NOT NULL AND start_ts IS NOT NULL
),
pieces AS (
    SELECT *, row_number() OVER (PARTITION BY ent_code, lot ORDER BY start_ts) AS piece_no
    FROM (SELECT DISTINCT ent_code, lot, mkey, start_ts FROM taken)
),
plans AS (
    SELECT ent_code, lot, arg_max(plan_count, seq) AS plan_count FROM taken WHERE plan_count > 0 GROUP BY ALL
)
SELECT ent_code, lot, count(*) AS pieces, count(DISTINCT mkey) AS n_machines, count(DISTINCT start_ts::DATE) AS n_days,
       min(start_ts) AS first_start, max(start_ts) AS last_start, plan_count, count(*) / plan_count AS completion,
       min(start_ts) FILTER (piece_no = plan_count) AS plan_reached_at
FROM pieces
LEFT JOIN plans USING (ent_code, lot)
GROUP BY ent_code, lot, plan_count
