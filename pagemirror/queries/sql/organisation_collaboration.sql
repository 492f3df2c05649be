WITH taking_part AS (SELECT DISTINCT project_key, organisation_id, reporting_year FROM raw_members)
SELECT
    a.organisation_id AS organisation_a, b.organisation_id AS organisation_b,
    count(*) AS n_projects, min(a.reporting_year) AS first_year, max(a.reporting_year) AS last_year
FROM taking_part a JOIN taking_part b USING (project_key)
WHERE a.organisation_id < b.organisation_id GROUP BY ALL
