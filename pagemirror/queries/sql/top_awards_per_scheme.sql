SELECT funding_scheme_id, row_number() OVER w::INTEGER AS award_rank, project_key, title,
    award_amount
FROM raw_base WHERE funding_scheme_id IS NOT NULL AND award_amount IS NOT NULL
WINDOW w AS (PARTITION BY funding_scheme_id ORDER BY award_amount DESC, project_key)
QUALIFY award_rank <= 10
