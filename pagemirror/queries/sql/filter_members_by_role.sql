SELECT project_key, member_nr, member_id, organisation_id FROM raw_members WHERE is_leader
