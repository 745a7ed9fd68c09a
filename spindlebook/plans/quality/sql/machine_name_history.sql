WITH counted AS (
    SELECT mkey, start_ts, arg_max(machine_name, seq) AS machine_name
    FROM cycles
    WHERE mkey IS NOT NULL AND machine_name IS NOT NULL AND start_ts IS NOT NULL
    GROUP BY ALL
),
stretches AS (
    SELECT mkey, machine_name, min(start_ts) AS valid_from, count(*) AS n_cycles
    FROM (
        SELECT *, row_number() OVER (PARTITION BY mkey ORDER BY start_ts)
                  - row_number() OVER (PARTITION BY mkey, machine_name ORDER BY start_ts) AS stretch
        FROM counted
    )
    GROUP BY mkey, machine_name, stretch
)
SELECT mkey, row_number() OVER timeline AS version_no, machine_name, valid_from,
       lead(valid_from) OVER timeline AS valid_to, valid_to IS NULL AS is_current, n_cycles
FROM stretches
WINDOW timeline AS (PARTITION BY mkey ORDER BY valid_from)
