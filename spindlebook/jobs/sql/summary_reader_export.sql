-- uses: summary_report
SELECT ent_id, row_no, * EXCLUDE (ent_id, row_no, mkey, lot, is_striped)
FROM summary_report
