WITH compared AS (
    SELECT
        r.project_key,
        unnest(['row_hash', 'project_id', 'funding_scheme_id', 'leader_member_id',
            'leader_organisation_id', 'project_key']) AS column_name,
        unnest([r.row_hash, r.project_id, r.funding_scheme_id, r.leader_member_id,
            r.leader_organisation_id, r.project_key]) AS stored_value,
        unnest([k.row_hash, k.project_id, k.funding_scheme_id, k.leader_member_id,
            k.leader_organisation_id, k.project_key]) AS derived_value
    FROM raw_projects r JOIN record_keys k USING (project)
)
SELECT * FROM compared WHERE stored_value IS DISTINCT FROM derived_value
