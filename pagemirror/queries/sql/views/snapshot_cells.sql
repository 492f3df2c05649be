-- One row per snapshot record and declared field, with its typed value as text.
SELECT run_id::BIGINT AS run_id, project_key, column_name, typed_value
FROM (SELECT COLUMNS(*)::VARCHAR FROM snapshot_base)
UNPIVOT INCLUDE NULLS (typed_value FOR column_name IN (
    title, department, sub_department, reporting_year, start_date, end_date, award_amount,
    summary_nl, summary_en
))
