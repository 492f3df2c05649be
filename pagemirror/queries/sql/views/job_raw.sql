-- The raw table after each job that merges.
SELECT * FROM job_snapshots ANTI JOIN raw_projects USING (project_key, row_hash)
UNION ALL BY NAME
SELECT job, r.* FROM raw_projects r JOIN job_snapshots USING (project_key, row_hash)
