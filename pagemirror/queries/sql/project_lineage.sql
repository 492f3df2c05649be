WITH RECURSIVE clues AS (
    SELECT run_id, is_insert, project_key, unnest([1, 2]) AS kind, unnest([project_id, title]) clue
    FROM prod_turnover JOIN record_keys USING (project) JOIN record_values USING (project)
),
sole AS (SELECT * FROM clues QUALIFY count(*) OVER (PARTITION BY run_id, kind, clue) = 2),
links AS (
    SELECT a.project_key AS a, b.project_key AS b
    FROM sole a JOIN sole b USING (run_id, kind, clue) WHERE a.is_insert <> b.is_insert
),
reached AS (
    SELECT project_key, project_key AS other FROM prod_records
    UNION
    SELECT project_key, b FROM reached JOIN links ON other = a
)
SELECT
    project_key, min(other) AS lineage_key, count(*) AS n_keys,
    project_key IN (SELECT project_key FROM prod_records WHERE next_run_id IS NULL) AS is_current
FROM reached GROUP BY project_key
