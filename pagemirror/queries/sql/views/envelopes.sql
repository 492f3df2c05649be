-- The shape of every distinct response and landed body.
WITH bodies AS (SELECT body FROM api_responses UNION SELECT body FROM landed_pages),
parsed AS (SELECT body, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM bodies)
SELECT
    body,
    CASE
        WHEN doc IS NULL THEN 'invalid_json'
        WHEN json_type(doc, '$.projects') IS DISTINCT FROM 'ARRAY' THEN 'projects'
        WHEN json_type(doc, '$.meta') IS DISTINCT FROM 'OBJECT' THEN 'meta'
        WHEN json_type(doc, '$.meta.pages') NOT IN ('BIGINT', 'UBIGINT')
            OR try_cast(doc ->> '$.meta.pages' AS INTEGER) IS NULL THEN 'meta.pages'
    END AS shape_error,
    CASE WHEN shape_error IS NULL THEN try_cast(doc ->> '$.meta.pages' AS INTEGER) END
        AS page_count,
    CASE WHEN shape_error IS NULL THEN doc ->> '$.projects[*]' END AS records,
    len(records)::INTEGER AS n_records
FROM parsed
