SELECT project_id, project, row_hash, funding_scheme_id, leader_member_id, leader_organisation_id,
    project_key
FROM raw_projects
