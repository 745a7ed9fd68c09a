WITH numbered_machines AS (
    SELECT mkey, CASE WHEN number = '' THEN 0 WHEN abs(rounded) < 1e10 THEN rounded::BIGINT END AS machine_no
    FROM (
        SELECT mkey, regexp_extract(machine_no, '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS number,
               round(TRY_CAST(number AS DOUBLE)) AS rounded
        FROM machines
    )
),
timed AS (
    SELECT *, start_ts::DATE AS report_date,
           [CASE WHEN ms IS NOT NULL THEN greatest(-3020399, least(3020399, round(ms / 1000)))::BIGINT END
            FOR ms IN [period_ms, active_ms, idle_ms, abs(period_ms - active_ms), period_ms + idle_ms]] AS shown
    FROM cycles
    JOIN enterprises USING (ent_code)
    JOIN numbered_machines USING (mkey)
    WHERE start_ts::TIME <= TIME '23:59:59'
)
SELECT report_date, seq, ent_id, mkey, lot, ent_code, ent_name, machine_no, machine_name, program,
       plan_count, part_count, start_ts, end_ts,
       shown[1] AS machining_s, shown[2] AS active_s, shown[3] AS setup_s, shown[4] AS wait_s, shown[5] AS cycle_s,
       CASE WHEN seq = min(seq) OVER (PARTITION BY ent_id, report_date, mkey) THEN 'Y' END AS first_flag,
       round(idle_ms / 1000)::BIGINT AS idle_s,
       row_number() OVER (
           PARTITION BY ent_id, report_date ORDER BY machine_no NULLS FIRST, machine_name NULLS FIRST, start_ts, seq
       ) AS row_no
FROM timed
