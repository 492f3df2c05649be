WITH counts AS (
    SELECT j.run_id, l.listing_id, j.last_n, arg_min(h.page_count, h.page_nr) AS page_count
    FROM job_runs j CROSS JOIN listings l
    LEFT JOIN landed_headers h ON h.run_id = j.run_id AND h.listing_id = l.listing_id
    GROUP BY ALL
),
numbered AS (
    SELECT *, unnest(range(1, coalesce(page_count, 1) + 1))::INTEGER AS page_nr FROM counts
),
expected AS (
    SELECT run_id, listing_id, page_nr, true AS is_expected FROM numbered
    WHERE coalesce(last_n, 0) <= 0 OR page_nr > coalesce(page_count, 1)::BIGINT - last_n
)
SELECT
    run_id, listing_id, page_nr, c.page_count,
    CASE WHEN is_expected IS NULL THEN 'stray' WHEN landed_at IS NULL THEN 'missing'
        WHEN h.page_count IS NULL THEN 'corrupt' ELSE 'ok' END AS page_state,
    n_records
FROM expected FULL JOIN landed_headers h USING (run_id, listing_id, page_nr)
JOIN counts c USING (run_id, listing_id)
