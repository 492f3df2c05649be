SELECT department, reporting_year, count(*) AS n_projects, count(award_amount) AS n_awards,
    sum(award_amount)::BIGINT AS total_award
FROM raw_base GROUP BY ALL
