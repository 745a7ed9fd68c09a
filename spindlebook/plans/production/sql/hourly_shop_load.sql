-- uses: busy_stretches
SELECT ent_code, DATE '0001-01-01' + to_seconds(hour_s) AS hour_start, count(DISTINCT mkey) AS n_machines,
       sum(least(end_s, hour_s + 3600) - greatest(start_s, hour_s))::BIGINT AS busy_s, busy_s / 3600 AS mean_running
FROM (SELECT *, unnest(range(start_s // 3600 * 3600, end_s, 3600)) AS hour_s FROM busy_stretches)
GROUP BY ent_code, hour_s
