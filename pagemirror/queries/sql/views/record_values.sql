-- The nine declared fields of every distinct record text, cleansed and typed.
SELECT
    project, clean(title) AS title, clean(department) AS department,
    clean(sub_department) AS sub_department, as_int(reporting_year) AS reporting_year,
    as_date(start_date) AS start_date, as_date(end_date) AS end_date,
    as_int(award_amount) AS award_amount, clean(summary_nl) AS summary_nl,
    clean(summary_en) AS summary_en
FROM record_fields
