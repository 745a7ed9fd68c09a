-- uses: detail_report
SELECT ent_id, from_program, program AS to_program, count(*) AS changeovers, count(DISTINCT mkey) AS n_machines,
       sum(idle_s)::BIGINT AS total_idle_s, median(idle_s) AS median_idle_s, max(idle_s) AS max_idle_s
FROM (
    SELECT *, lag(program) OVER (PARTITION BY ent_id, report_date, mkey ORDER BY start_ts, seq) AS from_program
    FROM detail_report
    WHERE program IS NOT NULL
)
WHERE from_program <> program
GROUP BY ALL
