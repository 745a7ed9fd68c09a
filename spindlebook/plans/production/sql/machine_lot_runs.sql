WITH runs AS (
    SELECT mkey, lot, min(position) AS position, min(start_ts) AS run_start, max(end_ts) AS run_end,
           count(*) AS n_cycles, arg_min_null(idle_ms, position) AS changeover_ms
    FROM (
        SELECT *, row_number() OVER (PARTITION BY mkey ORDER BY start_ts, seq) AS position,
               row_number() OVER (PARTITION BY mkey, lot ORDER BY start_ts, seq) AS position_in_lot
        FROM cycles
        WHERE mkey IS NOT NULL AND lot IS NOT NULL AND start_ts IS NOT NULL
    )
    GROUP BY mkey, lot, position - position_in_lot
)
SELECT mkey, row_number() OVER (PARTITION BY mkey ORDER BY position) AS run_no, lot, run_start, run_end, n_cycles,
       changeover_ms, position > min(position) OVER (PARTITION BY mkey, lot) AS resumed
FROM runs
