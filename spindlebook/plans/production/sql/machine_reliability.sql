-- uses: detail_report_with_stats, setup_outliers_net_of_breaks
SELECT ent_id, mkey, sum(greatest(machining_s, 0))::BIGINT AS running_s, count(net_idle_s) AS stops,
       avg(net_idle_s - idle_median) AS mean_stop_s, running_s / nullif(stops, 0) AS mean_between_stops_s
FROM (
    SELECT * FROM detail_report_with_stats
    QUALIFY row_number() OVER (PARTITION BY ent_id, mkey, start_ts ORDER BY seq) = 1
)
LEFT JOIN (SELECT ent_id, seq, net_idle_s FROM setup_outliers_net_of_breaks WHERE still_outlier) USING (ent_id, seq)
WHERE idle_s IS NOT NULL AND idle_fence > 0
GROUP BY ent_id, mkey
