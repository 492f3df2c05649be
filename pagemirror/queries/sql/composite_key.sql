SELECT r.project_key AS stored_key, k.project_id, k.project_key, k.funding_scheme_id,
    k.leader_member_id, k.leader_organisation_id
FROM raw_projects r JOIN record_keys k USING (project)
