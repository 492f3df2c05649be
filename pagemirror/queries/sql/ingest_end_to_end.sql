SELECT * EXCLUDE (job) FROM job_base WHERE job = 'full'
