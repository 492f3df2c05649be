WITH counted AS (
    SELECT column_name, stored_value, count(stored_value) AS n FROM identity_values GROUP BY ALL
)
SELECT column_name, count(*) FILTER (n > 1) AS duplicate_count,
    coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS duplicate_rows
FROM counted GROUP BY column_name
