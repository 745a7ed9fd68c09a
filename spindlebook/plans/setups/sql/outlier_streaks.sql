-- uses: detail_report_with_stats
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY ent_id, report_date, mkey ORDER BY start_ts, seq) AS position,
           row_number() OVER (PARTITION BY ent_id, report_date, mkey, is_outlier ORDER BY start_ts, seq) AS among_like
    FROM detail_report_with_stats
)
SELECT ent_id, report_date, mkey, arg_min(seq, position) AS first_seq, arg_max(seq, position) AS last_seq,
       min(start_ts) AS first_start, max(start_ts) AS last_start, count(*) AS n_cycles, sum(idle_s)::BIGINT AS idle_s
FROM placed
WHERE is_outlier
GROUP BY ent_id, report_date, mkey, position - among_like
HAVING count(*) >= 2
