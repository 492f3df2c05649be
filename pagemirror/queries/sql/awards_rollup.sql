SELECT
    (2 - grouping(department) - grouping(sub_department))::INTEGER AS group_level,
    department, sub_department, count(*) AS n_projects,
    count(DISTINCT leader_member_id) AS n_leaders, sum(award_amount)::BIGINT AS total_award,
    median(award_amount::DOUBLE) AS median_award
FROM raw_base GROUP BY ROLLUP (department, sub_department) HAVING count(*) > 0
