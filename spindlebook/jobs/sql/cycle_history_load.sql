SELECT CASE WHEN start_ts::TIME <= TIME '23:59:59' THEN start_ts::DATE END AS report_date, count(*) AS n_cycles,
       count(DISTINCT ent_code) AS n_codes, count(DISTINCT mkey) AS n_machines, min(seq) AS min_seq,
       max(seq) AS max_seq, sum(period_ms)::BIGINT AS period_ms
FROM cycles
GROUP BY ALL
