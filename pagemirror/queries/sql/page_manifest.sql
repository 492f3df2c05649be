WITH listed AS (
    SELECT run_id, listing_id, unnest(range(1, page_count + 1))::INTEGER AS nr, page_count, last_n
    FROM paginated_fetch JOIN envelopes USING (body)
    JOIN job_runs USING (run_id) JOIN listings USING (listing_id)
    WHERE page_nr = 1
)
SELECT run_id, listing_id, nr AS page_nr, page_count FROM listed
WHERE coalesce(last_n, 0) <= 0 OR nr > page_count::BIGINT - last_n
