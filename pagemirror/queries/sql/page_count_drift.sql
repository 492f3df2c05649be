WITH stated AS (
    SELECT *, first(page_count) OVER (PARTITION BY run_id, listing_id ORDER BY page_nr) first_count
    FROM landed_headers WHERE page_count IS NOT NULL
)
SELECT
    run_id, listing_id, first_count, min(page_count) AS min_count, max(page_count) AS max_count,
    count(*) FILTER (page_count <> first_count) AS n_drift_pages,
    min(page_nr) FILTER (page_count <> first_count) AS first_drift_page
FROM stated GROUP BY ALL HAVING n_drift_pages > 0
