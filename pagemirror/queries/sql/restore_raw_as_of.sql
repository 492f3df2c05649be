SELECT * EXCLUDE (run_id), run_id FROM keyed_snapshot
WHERE run_id = (
    SELECT arg_max(run_id, step) FROM prod_steps
    WHERE started_at
        <= (SELECT max(started_at) FROM job_runs WHERE environment = 'prod') - INTERVAL 21 DAYS
)
