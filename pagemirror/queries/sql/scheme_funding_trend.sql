WITH yearly AS (
    SELECT funding_scheme_id, reporting_year, count(*) AS n_projects,
        coalesce(sum(award_amount), 0)::BIGINT AS total_award
    FROM raw_base WHERE reporting_year IS NOT NULL GROUP BY ALL
)
SELECT
    *,
    CASE WHEN lag(reporting_year) OVER w = reporting_year::BIGINT - 1
        THEN total_award - lag(total_award) OVER w END AS award_change,
    sum(total_award) OVER w::BIGINT AS running_award,
    total_award / nullif(sum(total_award) OVER (PARTITION BY reporting_year), 0) AS year_share
FROM yearly
WINDOW w AS (PARTITION BY funding_scheme_id ORDER BY reporting_year)
