WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY run_id, project_key) AS n_copies FROM snapshot_records
),
per_run AS (
    SELECT
        run_id, count(project_key) AS n_rows, n_rows - count(project_id) AS null_ids,
        count(DISTINCT project_key) FILTER (n_copies > 1) AS repeated_keys
    FROM job_runs LEFT JOIN counted USING (run_id) GROUP BY run_id
)
SELECT run_id, 'project_id' AS column_name, n_rows, null_ids AS null_count,
    0::BIGINT AS duplicate_count, null_ids = 0 AS passed
FROM per_run
UNION ALL
SELECT run_id, 'project_key', n_rows, 0, repeated_keys, repeated_keys = 0 FROM per_run
