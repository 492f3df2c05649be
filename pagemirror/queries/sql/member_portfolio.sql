WITH taking_part AS (
    SELECT member_id, project_key, award_amount, start_date, bool_or(is_leader) AS leads
    FROM raw_members GROUP BY ALL
),
ties AS (
    SELECT member_id, count(DISTINCT organisation_id) AS n_organisations
    FROM raw_members GROUP BY ALL
)
SELECT
    member_id, count(*) AS n_projects, count(*) FILTER (leads) AS n_led, n_organisations,
    coalesce(sum(award_amount), 0)::BIGINT AS total_award,
    min(start_date) AS first_start, max(start_date) AS last_start
FROM taking_part JOIN ties USING (member_id) GROUP BY ALL
