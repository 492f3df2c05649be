WITH positive AS (
    SELECT project_key, award_amount::BIGINT AS amount,
        quantile_disc(award_amount, 0.5) OVER (PARTITION BY funding_scheme_id) AS scheme_median
    FROM raw_base WHERE award_amount > 0
)
SELECT project_key, 'amount_outlier' AS finding, scheme_median FROM positive
WHERE amount > 20 * scheme_median::BIGINT OR 20 * amount < scheme_median
UNION ALL
SELECT project_key, 'ends_before_start', NULL FROM raw_base WHERE end_date < start_date
UNION ALL
SELECT project_key, 'amount_not_positive', NULL FROM raw_base WHERE award_amount <= 0
