-- Every stored recipient list, with the enterprise id that its key reads as.
SELECT TRY_CAST('0' || regexp_extract(cd, '^ *([0-9]+)', 1) AS BIGINT) AS ent_id,
       cd_name AS ent_name, value_str AS recipients
FROM ref_codes
WHERE grp_cd = 'proc_report_recvs'
