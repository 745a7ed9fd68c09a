-- uses: detail_report
SELECT ent_id, report_date, mkey, count(*) OVER (PARTITION BY ent_id, report_date, mkey) AS n_cycles,
       seq AS first_seq, start_ts AS first_start, idle_s AS first_idle_s,
       first_value(seq) OVER by_start AS earliest_seq, first_value(start_ts) OVER by_start AS earliest_start,
       first_value(idle_s) OVER by_start AS earliest_idle_s, first_seq <> earliest_seq AS misplaced
FROM detail_report
WINDOW by_start AS (PARTITION BY ent_id, report_date, mkey ORDER BY start_ts, seq)
QUALIFY first_flag = 'Y'
