WITH by_page AS (
    SELECT run_id, count(*) FILTER (page_state = 'ok') AS n_ok,
        bool_or(page_state IN ('missing', 'corrupt')) AS has_gap
    FROM scan_run_pages GROUP BY run_id
),
by_record AS (
    SELECT run_id, count(*) AS n, count(project_id) AS n_ids, count(DISTINCT project_key) AS n_keys
    FROM snapshot_records GROUP BY run_id
)
SELECT
    run_id, environment,
    row_number() OVER (PARTITION BY environment ORDER BY started_at, run_id)::INTEGER AS run_nr,
    coalesce(n_ok, 0) AS n_pages, coalesce(n, 0) AS n_records,
    CASE WHEN has_gap THEN 'incomplete' WHEN n IS NULL THEN 'empty' WHEN n_ids < n THEN 'null_id'
        WHEN n_keys < n THEN 'duplicate_key' ELSE 'accepted' END AS verdict
FROM job_runs LEFT JOIN by_page USING (run_id) LEFT JOIN by_record USING (run_id)
