WITH named AS (
    SELECT step, unnest(json_keys(doc)) AS field_name, unnest(json_extract(doc, '$.*')) AS field
    FROM prod_records JOIN record_docs USING (project)
),
counted AS (
    SELECT
        step, field_name,
        CASE WHEN regexp_full_match(field::VARCHAR, '-?\d+') THEN 'integer'
            WHEN json_type(field) = 'DOUBLE' THEN 'number'
            WHEN json_type(field) = 'VARCHAR' THEN 'string'
            ELSE coalesce(lower(json_type(field)), 'null') END AS json_type,
        count(*) AS n
    FROM named GROUP BY ALL
),
previous AS (SELECT * REPLACE (step + 1 AS step) FROM counted)
SELECT
    run_id, field_name, json_type, coalesce(c.n, 0) AS n_records,
    CASE WHEN step > 1 THEN coalesce(p.n, 0) END AS n_before,
    CASE WHEN step = 1 THEN 'first' WHEN p.n IS NULL THEN 'new' WHEN c.n IS NULL THEN 'gone'
        ELSE 'kept' END AS drift
FROM counted c FULL JOIN previous p USING (step, field_name, json_type)
JOIN prod_steps USING (step)
