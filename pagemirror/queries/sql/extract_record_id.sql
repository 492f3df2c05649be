SELECT run_id, listing_id, page_nr, record_nr, project_id, funding_scheme_id FROM landed_records
