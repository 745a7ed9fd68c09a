WITH lines AS (
    SELECT mkey, lot, count(*) AS n, regr_slope(active_ms, part_count) AS slope_ms,
           regr_intercept(active_ms, part_count) + slope_ms * min(part_count) AS first_fit_ms,
           regr_intercept(active_ms, part_count) + slope_ms * max(part_count) AS last_fit_ms,
           CASE WHEN count(DISTINCT active_ms) > 1 THEN corr(active_ms, part_count) ** 2 END AS r_squared
    FROM cycles
    WHERE mkey IS NOT NULL AND lot IS NOT NULL AND part_count > 0 AND active_ms > 0
    GROUP BY mkey, lot
    HAVING count(DISTINCT part_count) >= 3
)
SELECT mkey, lot, n,
       CASE WHEN abs(COLUMNS('(.*_ms|r_squared)')) < 1e-6 THEN 0 ELSE COLUMNS('(.*_ms|r_squared)') END AS '\1'
FROM lines
