WITH runs AS (
    SELECT *,
        lead(started_at) OVER (PARTITION BY environment ORDER BY started_at, run_id) AS next_at
    FROM job_runs
),
timed AS (
    SELECT *, date_sub('second', started_at, landed_at)::INTEGER AS delay
    FROM landed_pages JOIN runs USING (run_id)
)
SELECT
    run_id, host, count(*) AS n_pages, count(*) FILTER (landed_at > ended_at) AS n_after_end,
    count(*) FILTER (landed_at > next_at) AS n_after_next_start, max(landed_at) AS last_landed_at,
    list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS p50_seconds,
    list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_seconds
FROM timed GROUP BY run_id, host
