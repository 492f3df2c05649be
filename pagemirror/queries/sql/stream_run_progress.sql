SELECT
    run_id, listing_id, s.page_count,
    count(*) FILTER (page_state = 'ok') AS n_ok,
    count(*) FILTER (page_state = 'corrupt') AS n_corrupt,
    count(*) FILTER (page_state = 'missing') AS n_missing,
    count(*) FILTER (page_state = 'stray') AS n_stray,
    CASE WHEN n_corrupt + n_missing = 0 THEN max(landed_at) FILTER (page_state = 'ok') END
        AS completed_at
FROM scan_run_pages s LEFT JOIN landed_headers USING (run_id, listing_id, page_nr)
GROUP BY run_id, listing_id, s.page_count HAVING count(landed_at) > 0
