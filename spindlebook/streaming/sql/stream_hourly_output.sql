SELECT ent_id, date_trunc('hour', start_ts) AS hour_start, count(*) AS n_cycles, count(DISTINCT mkey) AS n_machines,
       sum(period_ms)::BIGINT AS period_ms, sum(active_ms)::BIGINT AS active_ms
FROM cycles
JOIN enterprises USING (ent_code)
WHERE start_ts IS NOT NULL
GROUP BY ALL
