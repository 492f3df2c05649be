SELECT * EXCLUDE (job) FROM job_raw WHERE job = 'ended'
UNION ALL BY NAME
SELECT * FROM raw_projects WHERE 'ended' NOT IN (SELECT job FROM job_raw)
