WITH stretches AS (
    SELECT *, step - row_number() OVER (PARTITION BY project_key, row_hash ORDER BY step) AS stretch
    FROM prod_records
)
SELECT
    project_key,
    row_number() OVER (PARTITION BY project_key ORDER BY min(step))::INTEGER AS version_nr,
    min(started_at) AS valid_from, last(next_started_at ORDER BY step) AS valid_to,
    row_hash, project
FROM stretches GROUP BY project_key, row_hash, project, stretch
