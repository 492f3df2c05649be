WITH sole AS (
    SELECT * FROM prod_turnover JOIN record_keys USING (project)
    QUALIFY count(*) OVER (PARTITION BY run_id, project_id, is_insert) = 1
)
SELECT
    run_id, project_id, o.project_key AS old_key, n.project_key AS new_key,
    coalesce(o.funding_scheme_id, '') <> coalesce(n.funding_scheme_id, '') AS scheme_changed,
    o.leader_member_id IS DISTINCT FROM n.leader_member_id AS leader_changed,
    o.leader_organisation_id IS DISTINCT FROM n.leader_organisation_id AS organisation_changed
FROM sole o JOIN sole n USING (run_id, project_id) WHERE n.is_insert AND NOT o.is_insert
