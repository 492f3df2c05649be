-- The base rows of the stored raw table.
SELECT
    clean(project_id) AS project_id, clean(project_key) AS project_key,
    clean(funding_scheme_id) AS funding_scheme_id, clean(leader_member_id) AS leader_member_id,
    clean(leader_organisation_id) AS leader_organisation_id, v.* EXCLUDE (project)
FROM raw_projects JOIN record_values v USING (project)
