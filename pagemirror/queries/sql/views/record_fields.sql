-- The nine declared fields of every distinct record text, as text.
SELECT
    project, doc ->> '$.title' AS title, doc ->> '$.department' AS department,
    doc ->> '$.sub_department' AS sub_department, doc ->> '$.reporting_year' AS reporting_year,
    doc ->> '$.start_date' AS start_date, doc ->> '$.end_date' AS end_date,
    doc ->> '$.award_amount' AS award_amount, doc ->> '$.summary_nl' AS summary_nl,
    doc ->> '$.summary_en' AS summary_en
FROM record_docs
