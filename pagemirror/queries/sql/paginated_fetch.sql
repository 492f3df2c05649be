SELECT
    run_id, listing_id, page_nr, bool_or(is_good) AS fetched,
    coalesce(min(attempt) FILTER (is_good), 3) AS tries,
    CASE WHEN NOT fetched THEN coalesce(max(fetch_error) FILTER (attempt = 3), 'network') END
        AS fetch_error,
    arg_min(body, attempt) FILTER (is_good) AS body
FROM (SELECT *, fetch_error IS NULL AND attempt BETWEEN 1 AND 3 AS is_good FROM requests)
GROUP BY run_id, listing_id, page_nr
