SELECT column_name, raw_value, count(*) AS n_rows, min(project_key) AS first_key
FROM field_states WHERE state = 'uncastable' GROUP BY ALL
