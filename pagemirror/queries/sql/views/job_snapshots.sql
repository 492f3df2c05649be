-- The snapshot that each rehearsed job would merge; none for a job that stops before that.
WITH jobs AS (
    SELECT job, is_resumed, arg_max(run_id, (started_at, run_id)) AS run_id
    FROM (VALUES ('full', 'prod', false), ('window', 'dev', false), ('resumed', 'prod', true))
        v(job, environment, is_resumed)
    JOIN job_runs USING (environment)
    GROUP BY ALL
),
listed AS (
    SELECT job, coalesce(CASE WHEN is_resumed THEN l.body END, f.body) AS body
    FROM jobs JOIN page_manifest USING (run_id)
    LEFT JOIN landed_pages l USING (run_id, listing_id, page_nr)
    LEFT JOIN paginated_fetch f USING (run_id, listing_id, page_nr)
),
found AS (SELECT job, k.* FROM listed JOIN keyed_bodies k ON md5(body) = body_hash),
stopped AS (
    SELECT job FROM jobs, listings l
    WHERE NOT EXISTS (
        SELECT 1 FROM paginated_fetch f
        WHERE f.run_id = jobs.run_id AND f.listing_id = l.listing_id AND page_nr = 1 AND fetched
    )
    UNION SELECT job FROM listed LEFT JOIN envelopes USING (body) WHERE page_count IS NULL
    UNION SELECT job FROM found GROUP BY job
    HAVING count(project_id) < count(*) OR count(DISTINCT project_key) < count(*)
)
SELECT * EXCLUDE (body_hash, record_nr, n_leaders) FROM found ANTI JOIN stopped USING (job)
UNION ALL
SELECT 'ended', * EXCLUDE (run_id) FROM keyed_snapshot
WHERE run_id = (
    SELECT arg_max(run_id, (started_at, run_id)) FROM job_runs
    WHERE environment = 'prod' AND ended_at IS NOT NULL
)
UNION ALL
SELECT 'accepted', * EXCLUDE (run_id) FROM keyed_snapshot SEMI JOIN last_prod_run USING (run_id)
