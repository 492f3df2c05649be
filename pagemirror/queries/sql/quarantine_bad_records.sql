SELECT
    run_id, listing_id, page_nr, record_nr, project_key,
    CASE WHEN project_id IS NULL THEN 'null_id'
        WHEN clean(project_id) IS NULL THEN 'placeholder_id'
        WHEN min(row_hash) OVER w <> max(row_hash) OVER w THEN 'duplicate_conflict'
        WHEN count(*) OVER w > 1 THEN 'duplicate_identical' END AS reason,
    count(*) OVER w AS n_copies, project
FROM snapshot_records
WINDOW w AS (PARTITION BY run_id, project_key)
QUALIFY reason IS NOT NULL
