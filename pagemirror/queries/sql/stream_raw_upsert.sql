SELECT project_id, project, row_hash, funding_scheme_id, leader_member_id, leader_organisation_id,
    project_key, run_id
FROM landed_records JOIN job_runs USING (run_id)
WHERE environment = 'prod' AND project_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY project_key
    ORDER BY started_at DESC, run_id DESC, listing_id DESC, page_nr DESC, record_nr DESC
) = 1
