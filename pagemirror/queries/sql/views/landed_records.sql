-- Every landed record, keyed.
SELECT run_id, listing_id, page_nr, landed_at, k.* EXCLUDE (body_hash)
FROM landed_pages p JOIN keyed_bodies k ON md5(p.body) = k.body_hash
