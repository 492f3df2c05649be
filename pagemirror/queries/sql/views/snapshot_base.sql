-- The base rows of every snapshot.
SELECT
    run_id, clean(project_id) AS project_id, project_key,
    clean(funding_scheme_id) AS funding_scheme_id, leader_member_id, leader_organisation_id,
    v.* EXCLUDE (project)
FROM snapshot_records JOIN record_values v USING (project)
