SELECT environment, s.* FROM keyed_snapshot s JOIN accepted_runs USING (run_id)
WHERE next_run_id IS NULL
