-- One row per stored record and identity column.
SELECT column_name, stored_value
FROM raw_projects UNPIVOT INCLUDE NULLS (stored_value FOR column_name IN (
    project_id, project_key, funding_scheme_id, leader_member_id, leader_organisation_id
))
