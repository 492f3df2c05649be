WITH fresh AS (SELECT * FROM keyed_snapshot SEMI JOIN last_prod_run USING (run_id))
SELECT
    project_key,
    CASE WHEN t.row_hash IS NULL THEN 'insert' WHEN s.row_hash IS NULL THEN 'delete'
        WHEN t.row_hash <> s.row_hash THEN 'update' ELSE 'unchanged' END AS change_type,
    t.row_hash AS old_hash, s.row_hash AS new_hash,
    CASE WHEN change_type = 'unchanged' THEN t.project ELSE s.project END AS project
FROM raw_projects t FULL JOIN fresh s USING (project_key)
WHERE EXISTS (SELECT 1 FROM fresh)
