-- The accepted runs, with their places among those of their environment.
SELECT
    j.*, row_number() OVER w AS step, lag(run_id) OVER w AS previous_run_id,
    lead(run_id) OVER w AS next_run_id, lead(started_at) OVER w AS next_started_at
FROM job_runs j
WHERE run_id IN (SELECT run_id FROM run_verdicts WHERE verdict = 'accepted')
WINDOW w AS (PARTITION BY environment ORDER BY started_at, run_id)
