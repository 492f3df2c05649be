SELECT run_id, listing_id, page_nr, attempt, shape_error, page_count, n_records FROM requests
