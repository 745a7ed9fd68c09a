SELECT *,
       row_number() OVER (
           PARTITION BY ent_id, report_date
           ORDER BY machine_no NULLS FIRST, machine_name NULLS FIRST, work_start NULLS FIRST, mkey NULLS FIRST,
                    lot NULLS FIRST, ent_name NULLS FIRST, program NULLS FIRST, parts_made NULLS FIRST,
                    work_end NULLS FIRST, break_s NULLS FIRST, net_work_s NULLS FIRST, net_load_s NULLS FIRST,
                    net_active_s NULLS FIRST, down_vs_work_s NULLS FIRST, down_vs_load_s NULLS FIRST,
                    util_vs_work NULLS FIRST, util_vs_load NULLS FIRST, avg_machining_s NULLS FIRST,
                    avg_active_s NULLS FIRST, avg_setup_s NULLS FIRST, avg_wait_s NULLS FIRST,
                    actual_cycle_s NULLS FIRST
       ) AS row_no,
       row_no % 2 = 1 AS is_striped
FROM lot_summary
WHERE ent_id IS NOT NULL AND report_date IS NOT NULL
