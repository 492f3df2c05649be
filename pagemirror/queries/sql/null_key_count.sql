UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (project, row_hash))) FROM raw_projects)
ON COLUMNS(*) INTO NAME column_name VALUE null_count
