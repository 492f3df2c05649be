WITH subsets AS (
    SELECT list_filter([1, 2, 3, 4], lambda i: (mask >> (i - 1)) & 1 = 1) AS chosen
    FROM range(1, 16) masks(mask)
),
counted AS (
    SELECT chosen, count(*) AS n FROM subsets, raw_projects
    GROUP BY chosen, list_select([
        project_id, coalesce(funding_scheme_id, ''), coalesce(leader_member_id, ''),
        coalesce(leader_organisation_id, '')
    ], chosen)
)
SELECT
    array_to_string(list_select(
        ['project_id', 'funding_scheme_id', 'leader_member_id', 'leader_organisation_id'], chosen
    ), '+') AS key_parts,
    count(n) AS n_values, count(*) FILTER (n > 1) AS n_shared_values,
    coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS n_shared_rows, coalesce(max(n), 0) AS max_rows
FROM subsets LEFT JOIN counted USING (chosen) GROUP BY chosen
