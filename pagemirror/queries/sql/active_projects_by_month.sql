WITH active AS (
    SELECT *, unnest(generate_series(
        date_trunc('month', start_date)::TIMESTAMP, end_date::TIMESTAMP, INTERVAL 1 MONTH
    ))::DATE AS month_start
    FROM raw_base WHERE start_date <= end_date
)
SELECT
    department, month_start, count(*) AS n_active,
    count(*) FILTER (start_date >= month_start) AS n_started,
    sum(
        coalesce(award_amount, 0)::DOUBLE / (end_date - start_date + 1)
        * (least(end_date, last_day(month_start)) - greatest(start_date, month_start) + 1)
    ) AS spread_award
FROM active GROUP BY ALL
