SELECT run_id, project_key, count(*) AS n_copies, count(DISTINCT row_hash) AS n_versions,
    list(landed_at ORDER BY landed_at)[2] AS repeated_at
FROM landed_records WHERE project_id IS NOT NULL
GROUP BY run_id, project_key HAVING n_copies > 1
