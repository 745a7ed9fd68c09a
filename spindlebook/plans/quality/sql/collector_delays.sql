-- uses: cycle_spans
SELECT ent_code, mkey, count(*) AS n_cycles, count(delay_s) AS late_cycles, avg(delay_s) AS mean_delay_s,
       max(delay_s) AS longest_delay_s, late_cycles / n_cycles AS late_share
FROM (
    SELECT ent_code, mkey, max(start_s) OVER arrived_before - end_s AS behind_s,
           CASE WHEN behind_s >= 3600 THEN behind_s END AS delay_s
    FROM cycle_spans
    WHERE ent_code IS NOT NULL AND mkey IS NOT NULL
    WINDOW arrived_before AS (PARTITION BY ent_code ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY row_number() OVER (PARTITION BY ent_code, mkey, start_s ORDER BY seq) = 1
)
GROUP BY ent_code, mkey
