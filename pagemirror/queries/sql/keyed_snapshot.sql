SELECT run_id, project_id, project, row_hash, funding_scheme_id, leader_member_id,
    leader_organisation_id, project_key
FROM snapshot_records SEMI JOIN accepted_runs USING (run_id)
