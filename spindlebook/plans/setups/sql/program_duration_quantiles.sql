-- uses: detail_report
SELECT ent_id, program, measure, count(*) AS n, quantile_cont(duration, 0.05) AS p05,
       quantile_cont(duration, 0.25) AS p25, quantile_cont(duration, 0.5) AS p50, quantile_cont(duration, 0.75) AS p75,
       quantile_cont(duration, 0.95) AS p95
FROM detail_report
UNPIVOT (duration FOR measure IN (machining_s, active_s, setup_s, wait_s, cycle_s))
WHERE program IS NOT NULL AND first_flag IS NULL
GROUP BY ALL
