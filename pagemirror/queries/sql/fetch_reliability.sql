SELECT
    run_id, host, count(*) AS n_requests, count(*) FILTER (attempt > 1) AS n_retries,
    count(*) FILTER (http_status IS NULL) AS n_network,
    count(*) FILTER (http_status >= 400) AS n_http,
    count(shape_error) FILTER (http_status < 400) AS n_bad_body,
    count(*) FILTER (fetch_error IS NULL) AS n_good,
    list(elapsed_ms ORDER BY elapsed_ms NULLS LAST)[(count(elapsed_ms) * 50 + 99) // 100] AS p50_ms,
    list(elapsed_ms ORDER BY elapsed_ms NULLS LAST)[(count(elapsed_ms) * 95 + 99) // 100] AS p95_ms
FROM requests GROUP BY run_id, host
