-- Every distinct record text, parsed if it is JSON.
SELECT project, CASE WHEN json_valid(project) THEN project::JSON END AS doc
FROM (SELECT project FROM body_records UNION SELECT project FROM raw_projects)
