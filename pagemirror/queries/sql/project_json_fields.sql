SELECT project_id, project_key, funding_scheme_id, leader_member_id, leader_organisation_id,
    f.* EXCLUDE (project)
FROM raw_projects JOIN record_fields f USING (project)
