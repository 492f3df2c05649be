WITH fresh AS (SELECT * FROM keyed_snapshot JOIN accepted_runs USING (run_id)),
previous AS (
    SELECT next_run_id AS run_id, project_key, row_hash FROM fresh WHERE next_run_id IS NOT NULL
    UNION ALL
    SELECT run_id, project_key, row_hash FROM prod_steps, raw_projects WHERE step = 1
),
-- A stored row survives for as long as every snapshot has its key with its hash.
merged AS (
    SELECT
        run_id, project_key, s.row_hash,
        CASE WHEN environment = 'prod' AND step = count(*) FILTER (s.row_hash = r.row_hash) OVER w
            THEN r.project_id ELSE s.project_id END AS project_id
    FROM fresh s LEFT JOIN raw_projects r USING (project_key)
    WINDOW w AS (PARTITION BY environment, project_key ORDER BY step)
),
merges AS (
    SELECT
        run_id, count(*) FILTER (p.row_hash IS NULL) AS inserted,
        count(*) FILTER (p.row_hash <> m.row_hash) AS updated,
        count(*) FILTER (m.row_hash IS NULL) AS deleted,
        count(m.row_hash) AS n_rows, count(clean(project_id)) = n_rows AS passed
    FROM merged m FULL JOIN previous p USING (run_id, project_key) GROUP BY run_id
)
SELECT
    run_id, environment,
    CASE WHEN passed THEN 'success' WHEN NOT passed THEN 'base_gate' ELSE verdict END AS outcome,
    coalesce(inserted, 0) AS n_inserted, coalesce(updated, 0) AS n_updated,
    coalesce(deleted, 0) AS n_deleted,
    coalesce(
        last_value(n_rows IGNORE NULLS) OVER w,
        CASE WHEN environment = 'prod' THEN (SELECT count(*) FROM raw_projects) ELSE 0 END
    ) AS raw_rows,
    coalesce(last_value(CASE WHEN passed THEN n_rows END IGNORE NULLS) OVER w, 0) AS base_rows
FROM run_verdicts LEFT JOIN merges USING (run_id)
WINDOW w AS (PARTITION BY environment ORDER BY run_nr)
