-- One row per stored record and declared field.
WITH cells AS (
    SELECT * FROM project_json_fields UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
        title, department, sub_department, reporting_year, start_date, end_date, award_amount,
        summary_nl, summary_en
    ))
)
SELECT
    project_key, column_name, raw_value,
    CASE WHEN column_name IN ('reporting_year', 'award_amount') THEN 'int'
        WHEN column_name IN ('start_date', 'end_date') THEN 'date' ELSE 'string' END AS dtype,
    CASE dtype WHEN 'int' THEN as_int(raw_value)::VARCHAR
        WHEN 'date' THEN (as_date(raw_value))::VARCHAR ELSE clean(raw_value) END AS typed_value,
    CASE WHEN raw_value IS NULL THEN 'missing' WHEN clean(raw_value) IS NULL THEN 'placeholder'
        WHEN typed_value IS NULL THEN 'uncastable' ELSE 'ok' END AS state
FROM cells
