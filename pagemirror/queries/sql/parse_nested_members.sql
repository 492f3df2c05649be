SELECT project_key, member_nr, member_role, member_id, organisation_id, is_leader FROM raw_members
