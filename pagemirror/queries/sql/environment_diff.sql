WITH latest AS (
    SELECT * FROM snapshot_cells JOIN accepted_runs USING (run_id) WHERE next_run_id IS NULL
),
compared AS (
    SELECT
        project_key, column_name,
        CASE WHEN p.run_id IS NULL THEN 'only_stage' WHEN s.run_id IS NULL THEN 'only_prod'
            WHEN s.typed_value IS DISTINCT FROM p.typed_value THEN 'values' END AS difference
    FROM (SELECT * FROM latest WHERE environment = 'stage') s
    FULL JOIN (SELECT * FROM latest WHERE environment = 'prod') p USING (project_key, column_name)
)
SELECT
    project_key, difference,
    string_agg(column_name, ',' ORDER BY column_name) FILTER (difference = 'values')
        AS differing_fields
FROM compared WHERE difference IS NOT NULL GROUP BY ALL
