-- uses: registrations, multiplier
SELECT ent_id, ent_name,
       (SELECT min(recipients) FROM registrations r WHERE r.ent_id = e.ent_id) AS recipients,
       (SELECT coalesce(min(value_str), '') FROM ref_codes WHERE grp_cd = 'proc_report_ver_hist' AND cd = '1')
           AS version_history,
       (SELECT k FROM multiplier) AS k
FROM enterprises e
