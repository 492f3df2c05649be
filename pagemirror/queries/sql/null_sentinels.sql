SELECT
    clean(project_id) AS project_id, clean(project_key) AS project_key,
    clean(funding_scheme_id) AS funding_scheme_id, clean(leader_member_id) AS leader_member_id,
    clean(leader_organisation_id) AS leader_organisation_id, clean(title) AS title,
    clean(department) AS department, clean(sub_department) AS sub_department,
    clean(reporting_year) AS reporting_year, clean(start_date) AS start_date,
    clean(end_date) AS end_date, clean(award_amount) AS award_amount,
    clean(summary_nl) AS summary_nl, clean(summary_en) AS summary_en
FROM project_json_fields
