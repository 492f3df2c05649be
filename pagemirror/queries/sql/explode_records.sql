SELECT run_id, listing_id, page_nr, record_nr, project, row_hash FROM landed_records
