SELECT seq, rule_name, mkey
FROM (
    SELECT seq, mkey,
           ent_code IS NULL OR mkey IS NULL AS missing_key,
           start_ts IS NULL OR end_ts IS NULL AS missing_time,
           period_ms IS NULL OR active_ms IS NULL OR idle_ms IS NULL AS missing_duration,
           period_ms < 0 OR active_ms < 0 OR idle_ms < 0 AS negative_duration,
           end_ts <= start_ts AS not_forward,
           active_ms > period_ms AS active_above_period,
           abs(epoch_us(end_ts) - epoch_us(start_ts) - period_ms * 1000) > 2000000 AS period_mismatch
    FROM cycles
)
UNPIVOT (broken FOR rule_name IN (COLUMNS(* EXCLUDE (seq, mkey))))
WHERE broken
