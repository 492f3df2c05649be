SELECT
    run_id, listing_id, page_nr, record_nr, project_id, project_key,
    clean(funding_scheme_id) AS funding_scheme_id, leader_member_id, leader_organisation_id,
    v.* EXCLUDE (project)
FROM landed_records JOIN record_values v USING (project)
WHERE clean(project_id) IS NOT NULL
