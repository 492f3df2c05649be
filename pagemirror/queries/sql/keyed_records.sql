SELECT * EXCLUDE (landed_at, project, n_leaders) FROM landed_records
