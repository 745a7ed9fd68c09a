-- uses: busy_stretches
WITH steps AS (
    SELECT ent_code, day_s, unnest([greatest(start_s, day_s), least(end_s, day_s + 86400)]) AS second,
           unnest([1, -1]) AS step
    FROM (SELECT *, unnest(range(start_s // 86400 * 86400, end_s, 86400)) AS day_s FROM busy_stretches)
),
levels AS (
    SELECT ent_code, day_s, second, sum(sum(step)) OVER timeline AS running,
           lead(second) OVER timeline - second AS lasts
    FROM steps
    GROUP BY ent_code, day_s, second
    WINDOW timeline AS (PARTITION BY ent_code, day_s ORDER BY second)
)
SELECT ent_code, (DATE '0001-01-01' + to_seconds(day_s))::DATE AS work_date, running::BIGINT AS peak_machines,
       DATE '0001-01-01' + to_seconds(min(second)) AS peak_at, sum(lasts)::BIGINT AS peak_s
FROM (SELECT * FROM levels QUALIFY running = max(running) OVER (PARTITION BY ent_code, day_s))
GROUP BY ent_code, day_s, running
