SELECT b.* EXCLUDE (job), change_type FROM job_base b JOIN snapshot_merge USING (project_key)
WHERE job = 'accepted'
UNION ALL
SELECT *, 'unchanged' FROM raw_base WHERE 'accepted' NOT IN (SELECT job FROM job_base)
