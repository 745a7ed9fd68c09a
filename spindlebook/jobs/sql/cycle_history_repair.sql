WITH placed AS (SELECT * FROM cycles WHERE mkey IS NOT NULL AND start_ts IS NOT NULL),
steady AS (
    SELECT seq,
           CASE WHEN lag(COLUMNS('^(ent_code|lot|program)$') IGNORE NULLS) OVER timeline
                     = lead(COLUMNS('^(ent_code|lot|program)$') IGNORE NULLS) OVER timeline
                THEN lag(COLUMNS('^(ent_code|lot|program)$') IGNORE NULLS) OVER timeline END AS "steady_\1"
    FROM placed
    WINDOW timeline AS (PARTITION BY mkey ORDER BY start_ts, seq)
),
last_ends AS (SELECT mkey, start_ts, arg_max_null(end_ts, seq) AS earlier_end FROM placed GROUP BY ALL),
candidates AS (
    SELECT c.*, steady_ent_code, steady_lot, steady_program,
           floor((epoch_us(end_ts) - epoch_us(c.start_ts)) / 1000)::BIGINT AS measured_ms,
           floor((epoch_us(c.start_ts) - epoch_us(earlier_end)) / 1000)::BIGINT AS waited_ms,
           CASE WHEN period_ms BETWEEN 1 AND 86400000 THEN c.start_ts + to_milliseconds(period_ms) END AS new_end,
           CASE WHEN measured_ms BETWEEN 1 AND 86400000 THEN measured_ms END AS new_period,
           CASE WHEN waited_ms >= 0 THEN waited_ms END AS new_idle
    FROM cycles c
    LEFT JOIN steady USING (seq)
    ASOF LEFT JOIN last_ends e ON e.mkey = c.mkey AND c.start_ts > e.start_ts
)
SELECT seq, coalesce(ent_code, steady_ent_code) AS ent_code, mkey, machine_name, coalesce(lot, steady_lot) AS lot,
       coalesce(program, steady_program) AS program, plan_count, part_count, start_ts,
       coalesce(end_ts, new_end) AS end_ts, coalesce(period_ms, new_period) AS period_ms, active_ms,
       coalesce(idle_ms, new_idle) AS idle_ms,
       concat_ws(
           ',',
           CASE WHEN c.end_ts IS NULL AND new_end IS NOT NULL THEN 'end_ts' END,
           CASE WHEN c.ent_code IS NULL AND steady_ent_code IS NOT NULL THEN 'ent_code' END,
           CASE WHEN c.idle_ms IS NULL AND new_idle IS NOT NULL THEN 'idle_ms' END,
           CASE WHEN c.lot IS NULL AND steady_lot IS NOT NULL THEN 'lot' END,
           CASE WHEN c.period_ms IS NULL AND new_period IS NOT NULL THEN 'period_ms' END,
           CASE WHEN c.program IS NULL AND steady_program IS NOT NULL THEN 'program' END
       ) AS filled
FROM candidates c
