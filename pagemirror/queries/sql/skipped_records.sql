WITH whole AS (
    SELECT run_id, listing_id FROM scan_run_pages JOIN job_runs USING (run_id)
    WHERE coalesce(last_n, 0) <= 0
    GROUP BY ALL HAVING bool_and(page_state IN ('ok', 'stray'))
),
stated AS (
    SELECT run_id, listing_id,
        (CASE WHEN json_valid(body) THEN body END) ->> '$.meta.count' AS total
    FROM landed_pages JOIN whole USING (run_id, listing_id) WHERE page_nr = 1
)
SELECT
    run_id, listing_id, as_int(total) AS stated_count, count(project_key) AS n_records,
    count(DISTINCT project_key) AS n_keys, stated_count - n_keys AS n_skipped
FROM stated LEFT JOIN snapshot_records USING (run_id, listing_id)
GROUP BY run_id, listing_id, total HAVING n_skipped > 0
