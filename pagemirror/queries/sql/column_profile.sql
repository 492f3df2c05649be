SELECT
    column_name,
    count(*) FILTER (state = 'missing') AS n_missing,
    count(*) FILTER (state = 'placeholder') AS n_placeholder,
    count(*) FILTER (state = 'uncastable') AS n_uncastable,
    count(*) FILTER (state = 'ok') AS n_usable,
    count(DISTINCT typed_value) AS n_distinct,
    max(length(raw_value))::INTEGER AS max_length
FROM unnest([
    'title', 'department', 'sub_department', 'reporting_year', 'start_date', 'end_date',
    'award_amount', 'summary_nl', 'summary_en'
]) declared(column_name)
LEFT JOIN field_states USING (column_name)
GROUP BY column_name
