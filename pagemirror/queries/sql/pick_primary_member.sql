SELECT run_id, listing_id, page_nr, record_nr, n_leaders, leader_member_id, leader_organisation_id
FROM landed_records
