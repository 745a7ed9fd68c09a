-- uses: detail_report, cycle_spans, break_clock
WITH standards AS (
    SELECT ent_code, program, median(least(round(period_ms / 1000), 3020399)) AS median_s
    FROM cycle_spans
    WHERE round(period_ms / 1000) > 0 AND start_ts::TIME <= TIME '23:59:59'
    GROUP BY ALL
),
first_copies AS (
    SELECT d.*, start_s, end_s
    FROM detail_report d
    JOIN cycle_spans USING (seq)
    WHERE machining_s > 0
    QUALIFY row_number() OVER (PARTITION BY ent_id, d.mkey, start_s ORDER BY seq) = 1
),
days AS (
    SELECT ent_id, report_date, mkey, count(*) AS n_cycles, min(start_s) AS start_s, max(end_s) AS end_s,
           sum(coalesce(median_s, machining_s)) AS standard_s, sum(machining_s)::BIGINT AS machining_s
    FROM first_copies
    LEFT JOIN standards USING (ent_code, program)
    GROUP BY ALL
)
SELECT d.ent_id, report_date, mkey, n_cycles,
       end_s - start_s - (end_s // 86400 - start_s // 86400) * coalesce(per_day, 0)
           - coalesce(b.passed, 0) + coalesce(a.passed, 0) AS planned_s,
       machining_s, standard_s, machining_s / nullif(planned_s, 0) AS availability,
       standard_s / machining_s AS performance, standard_s / nullif(planned_s, 0) AS effectiveness
FROM days d
LEFT JOIN (SELECT ent_id, count(*) AS per_day FROM break_clock GROUP BY ALL) USING (ent_id)
ASOF LEFT JOIN break_clock a ON a.ent_id = d.ent_id AND start_s % 86400 > a.sod
ASOF LEFT JOIN break_clock b ON b.ent_id = d.ent_id AND end_s % 86400 > b.sod
