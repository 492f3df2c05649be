-- Every landed page with what its envelope says.
SELECT run_id, listing_id, page_nr, landed_at, page_count, n_records
FROM landed_pages JOIN envelopes USING (body)
