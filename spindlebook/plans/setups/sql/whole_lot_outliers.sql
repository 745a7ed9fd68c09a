-- uses: detail_report_with_stats, multiplier
WITH taken AS (
    SELECT * FROM detail_report_with_stats WHERE first_flag IS NULL AND lot IS NOT NULL AND idle_s IS NOT NULL
),
lots AS (
    SELECT ent_id, lot, count(*) AS lot_n, quantile_cont(idle_s, 0.25) AS q1, quantile_cont(idle_s, 0.75) AS q3,
           q3 + (SELECT k FROM multiplier) * (q3 - q1) AS lot_fence
    FROM taken
    GROUP BY ent_id, lot
)
SELECT ent_id, seq, report_date, lot, idle_s, lot_n, idle_fence AS day_fence, lot_fence, is_outlier AS day_outlier,
       idle_s > lot_fence AND lot_fence > 0 AS lot_outlier
FROM taken
JOIN lots USING (ent_id, lot)
WHERE day_outlier OR lot_outlier
