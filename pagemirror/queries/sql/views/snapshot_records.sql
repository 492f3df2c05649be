-- The records on each run's expected, valid pages.
SELECT r.* FROM landed_records r JOIN scan_run_pages USING (run_id, listing_id, page_nr)
WHERE page_state = 'ok'
