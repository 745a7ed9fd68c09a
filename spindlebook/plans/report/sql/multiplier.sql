-- One row with the multiplier of the interquartile range.
SELECT coalesce(min(value_num), 1.5) AS k
FROM ref_codes
WHERE grp_cd = 'proc_report_const' AND cd = '1' AND isfinite(value_num)
