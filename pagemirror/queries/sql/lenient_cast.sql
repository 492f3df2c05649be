SELECT project_key, reporting_year, start_date, end_date, award_amount
FROM raw_projects JOIN record_values USING (project)
