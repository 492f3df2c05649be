WITH kept AS (SELECT run_id, project_key, row_hash FROM job_runs, raw_projects),
labelled AS (
    SELECT
        run_id,
        CASE WHEN count(t.row_hash) = 0 THEN 'insert' WHEN count(record_nr) = 0 THEN 'delete'
            WHEN bool_and(s.row_hash IS NOT DISTINCT FROM t.row_hash) THEN 'unchanged'
            ELSE 'update' END AS change_type
    FROM kept t FULL JOIN snapshot_records s USING (run_id, project_key)
    GROUP BY run_id, project_key
)
SELECT
    run_id, count(*) FILTER (change_type = 'insert') AS n_inserted,
    count(*) FILTER (change_type = 'update') AS n_updated,
    count(*) FILTER (change_type = 'unchanged') AS n_unchanged,
    count(*) FILTER (change_type = 'delete') AS n_deleted,
    n_deleted / nullif(n_updated + n_unchanged + n_deleted, 0) AS delete_share
FROM job_runs LEFT JOIN labelled USING (run_id) GROUP BY run_id
