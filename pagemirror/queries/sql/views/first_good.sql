-- Each page's earliest good response.
SELECT * FROM requests WHERE fetch_error IS NULL
QUALIFY row_number() OVER (PARTITION BY run_id, listing_id, page_nr ORDER BY logged_at, attempt) = 1
