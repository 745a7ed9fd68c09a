-- With the default letterhead.
-- uses: daily_report_job, enterprise_settings
SELECT request_id, ent_id, report_date, 'reports@example.com' AS sender, to_header,
       string_split(to_header, ', ') AS recipients,
       ent_name || ' 일일 가공 리포트 (' || report_date || ')' AS subject,
       report_date || ' ' || ent_name || ' 일일가공리포트.xlsx' AS file_name,
       concat_ws(repeat(chr(10), 2), '안녕하세요. 요청하신 일일 가공 리포트를 보내 드립니다.',
                 '첨부 파일은 ' || file_name || ' 입니다.', version_history) AS body
FROM daily_report_job
JOIN enterprise_settings USING (ent_id)
WHERE status = 200
