WITH fitted AS (
    SELECT seq, mkey, program, count(*) OVER series AS n, x - avg(x) OVER series AS dx, y - avg(y) OVER series AS dy,
           var_pop(x) OVER series + 0.0001 AS var_x, var_pop(y) OVER series + 0.0001 AS var_y,
           covar_pop(x, y) OVER series AS covariance
    FROM (
        SELECT *, ln(period_ms) AS x, ln(active_ms) AS y
        FROM cycles
        WHERE mkey IS NOT NULL AND program IS NOT NULL AND period_ms > 0 AND active_ms > 0
    )
    WINDOW series AS (PARTITION BY mkey, program)
)
SELECT seq, mkey, program, n,
       1 + dx ** 2 / var_x + (dy - covariance / var_x * dx) ** 2 / (var_y - covariance ** 2 / var_x) AS score,
       score > 15 AS is_anomaly
FROM fitted
