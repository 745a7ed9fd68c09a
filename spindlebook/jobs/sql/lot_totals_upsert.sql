SELECT ent_code, lot, count(*) AS n_cycles, sum(period_ms)::BIGINT AS period_ms, sum(active_ms)::BIGINT AS active_ms,
       min(start_ts) AS first_start, max(end_ts) AS last_end, max(seq) AS last_seq,
       arg_max_null(plan_count, seq) AS plan_count
FROM cycles
WHERE ent_code IS NOT NULL AND lot IS NOT NULL
GROUP BY ALL
