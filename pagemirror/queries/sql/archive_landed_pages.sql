SELECT run_id, listing_id, page_nr, host, landed_at, strlen(body) AS n_bytes, md5(body) AS body_hash
FROM landed_pages JOIN job_runs USING (run_id) WHERE ended_at IS NOT NULL
