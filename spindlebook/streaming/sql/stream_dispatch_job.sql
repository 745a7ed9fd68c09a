-- uses: dispatch_job
SELECT * FROM dispatch_job
