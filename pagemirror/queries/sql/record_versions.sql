SELECT row_hash, count(*) AS n_copies, count(DISTINCT run_id) AS n_runs
FROM landed_records WHERE row_hash IS NOT NULL GROUP BY row_hash
