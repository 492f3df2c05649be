SELECT * EXCLUDE (run_id) FROM keyed_snapshot
WHERE run_id IN (SELECT run_id FROM run_verdicts WHERE environment = 'stage' AND run_nr = 1)
