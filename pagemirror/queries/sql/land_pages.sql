WITH folder AS (
    SELECT run_id, listing_id, page_nr, false AS is_new, body FROM landed_pages
    UNION ALL
    SELECT run_id, listing_id, page_nr, true, f.body
    FROM paginated_fetch f SEMI JOIN page_manifest USING (run_id, listing_id, page_nr)
    ANTI JOIN landed_pages USING (run_id, listing_id, page_nr)
    WHERE fetched
)
SELECT
    run_id, listing_id, page_nr, is_new, n_records,
    CASE WHEN n_records IS NOT NULL THEN md5(coalesce(
        array_to_string(list_transform(records, lambda r: coalesce(r, '')), chr(10)), ''
    )) END AS records_hash
FROM folder JOIN envelopes USING (body)
