-- Every distinct logged request, with its error if it failed.
SELECT DISTINCT
    a.*, e.shape_error, e.page_count, e.n_records,
    CASE WHEN http_status IS NULL THEN 'network' WHEN http_status >= 400 THEN 'http'
        ELSE shape_error END AS fetch_error
FROM api_responses a JOIN envelopes e ON a.body IS NOT DISTINCT FROM e.body
