-- The raw columns that follow from every distinct record text.
WITH leaders AS (
    SELECT project, member_id, organisation_id, count(*) OVER (PARTITION BY project) AS n_leaders
    FROM record_members
    WHERE is_leader
    QUALIFY row_number() OVER (
        PARTITION BY project ORDER BY member_id NULLS FIRST, organisation_id NULLS FIRST
    ) = 1
)
SELECT
    doc ->> '$.project_id' AS project_id, project, md5(project) AS row_hash,
    doc ->> '$.funding_scheme_id' AS funding_scheme_id,
    member_id::VARCHAR AS leader_member_id, organisation_id::VARCHAR AS leader_organisation_id,
    concat(project_id, '|', funding_scheme_id, '|', member_id, '|', organisation_id) AS project_key,
    coalesce(n_leaders, 0)::INTEGER AS n_leaders
FROM record_docs LEFT JOIN leaders USING (project)
