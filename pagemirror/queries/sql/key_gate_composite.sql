WITH counted AS (
    SELECT l_orderkey, l_linenumber, l_orderkey IS NULL OR l_linenumber IS NULL AS has_null,
        NOT has_null AND count(*) OVER (PARTITION BY l_orderkey, l_linenumber) > 1 AS is_repeated
    FROM lineitem
)
SELECT
    count(*) AS n_rows, count(*) FILTER (has_null) AS null_count,
    count(DISTINCT (l_orderkey, l_linenumber)) FILTER (is_repeated) AS duplicate_count,
    count(*) FILTER (is_repeated) AS duplicate_rows,
    null_count = 0 AND duplicate_count = 0 AS passed
FROM counted
