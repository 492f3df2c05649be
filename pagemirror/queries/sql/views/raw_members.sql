-- The members of the stored raw table, with their records' typed values.
SELECT project_key, m.* EXCLUDE (project), award_amount, reporting_year, start_date
FROM raw_projects JOIN record_members m USING (project) JOIN record_values USING (project)
