-- uses: detail_report
WITH shifts AS (
    SELECT ent_id, start_sod, CASE WHEN end_sod < start_sod THEN end_sod + 86400 ELSE end_sod END AS end_sod,
           unnest([0, 1]) AS days_back
    FROM work_times
    WHERE kind = 'WRK' AND start_sod BETWEEN 0 AND 86399 AND work_times.end_sod BETWEEN 0 AND 86400
),
credited AS (
    SELECT ent_id, seq, report_date - days_back AS began_on, start_sod
    FROM detail_report
    JOIN shifts USING (ent_id)
    WHERE start_ts >= began_on + to_seconds(start_sod) AND start_ts < began_on + to_seconds(end_sod)
    QUALIFY row_number() OVER (PARTITION BY ent_id, seq ORDER BY began_on DESC, start_sod DESC) = 1
)
SELECT ent_id, coalesce(began_on, report_date) AS shift_date, coalesce(start_sod, -1) AS shift_start_sod,
       count(*) AS n_cycles, count(DISTINCT mkey) AS n_machines, sum(machining_s)::BIGINT AS machining_s,
       sum(active_s)::BIGINT AS active_s
FROM detail_report
LEFT JOIN credited USING (ent_id, seq)
GROUP BY ALL
