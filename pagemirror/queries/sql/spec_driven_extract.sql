WITH usable AS MATERIALIZED (
    SELECT * FROM column_specs
    WHERE regexp_full_match(json_path, '\$(\.\w+|\[\d+\])+') AND dtype IN ('string', 'int', 'date')
),
found AS (
    SELECT project_key, alias, dtype, json_extract_string(doc, json_path) AS raw_value
    FROM raw_projects JOIN record_docs USING (project), usable
),
typed AS (
    SELECT
        *, CASE WHEN dtype = 'string' THEN clean(raw_value) END AS string_value,
        CASE WHEN dtype = 'int' THEN as_int(raw_value) END AS int_value,
        CASE WHEN dtype = 'date' THEN as_date(raw_value) END AS date_value
    FROM found WHERE raw_value IS NOT NULL
)
SELECT
    project_key, alias, raw_value,
    CASE WHEN clean(raw_value) IS NULL THEN 'placeholder'
        WHEN string_value IS NULL AND int_value IS NULL AND date_value IS NULL THEN 'uncastable'
        ELSE 'ok' END AS value_state,
    string_value, int_value, date_value
FROM typed
