SELECT run_id, listing_id, page_nr, attempt, md5(g.body) AS body_hash
FROM first_good g ANTI JOIN landed_pages USING (run_id, listing_id, page_nr)
UNION ALL
SELECT run_id, listing_id, page_nr, NULL, md5(body) FROM landed_pages
