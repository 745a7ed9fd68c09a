WITH marked AS (
    SELECT *, start_ts > max(end_ts) OVER earlier + INTERVAL 30 MINUTE AS opens
    FROM cycles
    WHERE mkey IS NOT NULL AND end_ts > start_ts AND end_ts <= start_ts + INTERVAL 24 HOUR
    WINDOW earlier AS (PARTITION BY mkey ORDER BY start_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT mkey, min(start_ts) AS session_start, max(end_ts) AS session_end, count(*) AS n_cycles,
       sum(active_ms)::BIGINT AS active_ms
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY mkey ORDER BY start_ts, seq) AS session_no FROM marked)
GROUP BY mkey, session_no
