WITH held AS (SELECT * FROM raw_base WHERE leader_member_id IS NOT NULL AND start_date <= end_date)
SELECT a.project_key, a.leader_member_id, count(b.project_key) AS n_overlapping,
    coalesce(sum(b.award_amount), 0)::BIGINT AS overlapping_award
FROM held a LEFT JOIN held b
    ON a.leader_member_id = b.leader_member_id AND a.project_key <> b.project_key
    AND a.start_date <= b.end_date AND b.start_date <= a.end_date
GROUP BY ALL
