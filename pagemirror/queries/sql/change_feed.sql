WITH previous AS (
    SELECT next_run_id AS run_id, project_key, row_hash FROM prod_records
    WHERE next_run_id IS NOT NULL
)
SELECT
    run_id, project_key,
    CASE WHEN o.row_hash IS NULL THEN 'insert' WHEN n.row_hash IS NULL THEN 'delete'
        ELSE 'update' END AS change_type,
    o.row_hash AS old_hash, n.row_hash AS new_hash, project
FROM previous o FULL JOIN prod_records n USING (run_id, project_key)
WHERE o.row_hash IS DISTINCT FROM n.row_hash
