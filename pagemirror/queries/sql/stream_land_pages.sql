SELECT run_id, listing_id, page_nr, attempt, logged_at, n_records FROM first_good
