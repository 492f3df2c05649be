WITH fresh AS (
    SELECT * EXCLUDE (run_id) FROM keyed_snapshot
    WHERE run_id = (
        SELECT arg_max(run_id, (started_at, run_id)) FROM accepted_runs WHERE last_n > 0
    )
)
SELECT s.*, CASE WHEN t.row_hash IS NULL THEN 'insert' ELSE 'update' END AS change_type
FROM fresh s LEFT JOIN raw_projects t USING (project_key)
WHERE s.row_hash IS DISTINCT FROM t.row_hash
UNION ALL BY NAME
SELECT t.*, CASE WHEN s.row_hash IS NULL THEN 'kept' ELSE 'unchanged' END AS change_type
FROM raw_projects t LEFT JOIN fresh s USING (project_key)
WHERE s.row_hash IS NULL OR s.row_hash = t.row_hash
