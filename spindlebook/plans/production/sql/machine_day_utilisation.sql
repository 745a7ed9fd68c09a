-- uses: detail_report, cycle_spans, break_clock
WITH first_copies AS (
    SELECT d.*, start_s, end_s
    FROM detail_report d
    JOIN cycle_spans USING (seq)
    QUALIFY row_number() OVER (PARTITION BY ent_id, d.mkey, start_s ORDER BY seq) = 1
),
days AS (
    SELECT ent_id, report_date, mkey, count(*) AS n_cycles, min(start_s) AS start_s, max(end_s) AS end_s,
           coalesce(sum(active_s), 0)::BIGINT AS active_s
    FROM first_copies
    GROUP BY ALL
)
SELECT d.ent_id, report_date, mkey, n_cycles, end_s - start_s AS span_s,
       (end_s // 86400 - start_s // 86400) * coalesce(per_day, 0) + coalesce(b.passed, 0) - coalesce(a.passed, 0)
           AS break_s,
       active_s, active_s / nullif(span_s - break_s, 0) AS utilisation
FROM days d
LEFT JOIN (SELECT ent_id, count(*) AS per_day FROM break_clock GROUP BY ALL) USING (ent_id)
ASOF LEFT JOIN break_clock a ON a.ent_id = d.ent_id AND start_s % 86400 > a.sod
ASOF LEFT JOIN break_clock b ON b.ent_id = d.ent_id AND end_s % 86400 > b.sod
