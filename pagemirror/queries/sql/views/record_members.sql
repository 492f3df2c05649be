-- The members of every distinct record text.
WITH texts AS (SELECT project, doc ->> '$.project_members' AS members FROM record_docs),
parsed AS (SELECT project, CASE WHEN json_valid(members) THEN members::JSON END AS doc FROM texts),
lists AS (
    SELECT project,
        CASE json_type(doc) WHEN 'OBJECT' THEN [doc] WHEN 'ARRAY' THEN json_extract(doc, '$[*]')
        END AS members
    FROM parsed
),
elements AS (
    SELECT project, generate_subscripts(members, 1)::INTEGER AS member_nr, unnest(members) AS entry
    FROM lists
    WHERE len(list_filter(members, lambda m: json_type(m) NOT IN ('OBJECT', 'NULL'))) = 0
)
SELECT
    project, member_nr, entry ->> '$.role' AS member_role,
    CASE WHEN json_type(entry, '$.member_id') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(entry ->> '$.member_id' AS BIGINT) END AS member_id,
    CASE WHEN json_type(entry, '$.organisation_id') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(entry ->> '$.organisation_id' AS BIGINT) END AS organisation_id,
    member_role IS NOT DISTINCT FROM 'Project leader' AS is_leader
FROM elements
WHERE json_type(entry) = 'OBJECT'
