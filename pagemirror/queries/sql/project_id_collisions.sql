SELECT
    project_id, count(*) AS n_records, count(DISTINCT funding_scheme_id) AS n_schemes,
    count(DISTINCT leader_member_id) AS n_leaders,
    count(DISTINCT leader_organisation_id) AS n_organisations, count(DISTINCT title) AS n_titles
FROM raw_projects JOIN record_values USING (project)
GROUP BY project_id HAVING n_records > 1
