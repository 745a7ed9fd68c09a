-- uses: daily_report_job
SELECT * FROM daily_report_job
