WITH shares AS (
    SELECT organisation_id, bool_or(is_leader) AS leads,
        coalesce(award_amount, 0) / count(*) OVER (PARTITION BY project_key) AS portion
    FROM raw_members WHERE organisation_id IS NOT NULL
    GROUP BY project_key, organisation_id, award_amount
),
people AS (
    SELECT organisation_id, count(DISTINCT member_id) AS n_members FROM raw_members GROUP BY ALL
)
SELECT organisation_id, count(*) AS n_projects, count(*) FILTER (leads) AS n_led, n_members,
    sum(portion) AS shared_award
FROM shares JOIN people USING (organisation_id) GROUP BY ALL
