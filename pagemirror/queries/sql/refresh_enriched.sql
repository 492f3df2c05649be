SELECT
    b.*,
    CASE WHEN end_date >= start_date THEN end_date - start_date + 1 END::INTEGER AS duration_days,
    coalesce(n_members, 0)::INTEGER AS n_members,
    coalesce(n_organisations, 0)::INTEGER AS n_organisations,
    CASE WHEN json_type(doc, '$.products') = 'ARRAY'
        THEN len(list_filter(json_type(doc, '$.products[*]'), lambda kind: kind = 'OBJECT'))
        ELSE 0
    END::INTEGER AS n_products
FROM refresh_base b
JOIN raw_projects USING (project_key)
JOIN record_docs USING (project)
LEFT JOIN (
    SELECT
        project_key,
        count(DISTINCT member_id) AS n_members,
        count(DISTINCT organisation_id) AS n_organisations
    FROM raw_members GROUP BY project_key
) USING (project_key)
