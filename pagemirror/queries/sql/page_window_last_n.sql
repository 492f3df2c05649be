SELECT run_id, listing_id, min(page_nr) AS first_page, page_count AS last_page,
    (page_count - count(*))::INTEGER AS n_skipped
FROM page_manifest JOIN job_runs USING (run_id)
WHERE last_n > 0
GROUP BY run_id, listing_id, page_count
