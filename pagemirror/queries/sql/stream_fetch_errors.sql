SELECT
    host, time_bucket(INTERVAL 5 MINUTES, requested_at) AS window_start, count(*) AS n_requests,
    count(fetch_error) AS n_failed, n_failed / n_requests AS failure_rate
FROM requests GROUP BY host, window_start
