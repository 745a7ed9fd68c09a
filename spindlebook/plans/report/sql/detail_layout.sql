-- uses: detail_report
WITH changes AS (
    SELECT *, lot IS DISTINCT FROM lag(lot) OVER (PARTITION BY ent_id, report_date ORDER BY row_no) AS changed
    FROM detail_report
)
SELECT ent_id, report_date, seq, lot, row_no, row_no % 2 = 1 AS is_striped,
       count(*) FILTER (changed) OVER (PARTITION BY ent_id, report_date ORDER BY row_no) AS lot_run,
       lot_run % 2 = 1 AS is_lot_shaded
FROM changes
