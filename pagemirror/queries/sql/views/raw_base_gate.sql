-- Whether those base rows may be published.
SELECT count(project_id) = count(*) AND count(DISTINCT project_key) = count(*) AS passed
FROM raw_base
