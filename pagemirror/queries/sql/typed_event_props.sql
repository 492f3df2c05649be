WITH extracted AS (
    SELECT event_id, props, (CASE WHEN json_valid(props) THEN props END) ->> '$.k' AS raw_value
    FROM events
)
SELECT event_id, md5(props) AS row_hash, as_int(raw_value) AS k,
    clean(raw_value) IS NOT NULL AND k IS NULL AS k_failed
FROM extracted
