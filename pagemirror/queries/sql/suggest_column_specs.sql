WITH named AS (
    SELECT unnest(json_keys(doc)) AS field_name, unnest(doc ->> '$.*') AS raw_value
    FROM raw_projects JOIN record_docs USING (project) WHERE json_type(doc) = 'OBJECT'
)
SELECT
    field_name, count(*) AS n_records, count(clean(raw_value)) AS n_values,
    count(as_int(raw_value)) AS n_int, count(as_date(raw_value)) AS n_date,
    CASE n_values WHEN 0 THEN 'string' WHEN n_int THEN 'int' WHEN n_date THEN 'date'
        ELSE 'string' END AS suggested_dtype
FROM named
WHERE field_name NOT IN ('project_id', 'funding_scheme_id', 'project_members')
    AND '$.' || field_name NOT IN (SELECT json_path FROM column_specs)
GROUP BY field_name
