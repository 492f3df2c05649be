SELECT * EXCLUDE (job) FROM job_raw WHERE job = 'resumed'
UNION ALL BY NAME
SELECT * FROM raw_projects WHERE 'resumed' NOT IN (SELECT job FROM job_raw)
