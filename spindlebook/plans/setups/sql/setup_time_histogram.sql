-- uses: detail_report
SELECT *,
       sum(n) OVER (PARTITION BY ent_id ORDER BY band_start_s) / sum(n) OVER (PARTITION BY ent_id) AS cumulative_share
FROM (
    SELECT ent_id, CASE WHEN idle_s = 0 THEN 0 ELSE (2 ** floor(log2(idle_s + 0.5)))::BIGINT END AS band_start_s,
           count(*) AS n, sum(idle_s)::BIGINT AS total_s
    FROM detail_report
    WHERE first_flag IS NULL AND idle_s >= 0
    GROUP BY ALL
)
