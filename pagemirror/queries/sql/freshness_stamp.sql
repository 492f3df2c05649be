WITH timed AS (
    SELECT j.*, outcome = 'success' AS advanced, coalesce(ended_at, started_at) AS clock
    FROM job_runs j JOIN replay_runs USING (run_id)
)
SELECT
    run_id, environment,
    last_value(CASE WHEN advanced THEN clock END IGNORE NULLS) OVER w AS refreshed_at, advanced,
    floor((epoch_us(clock) - epoch_us(refreshed_at)) / 1000000)::BIGINT AS age_seconds
FROM timed
WINDOW w AS (PARTITION BY environment ORDER BY started_at, run_id)
