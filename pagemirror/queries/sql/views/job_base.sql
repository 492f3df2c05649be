-- The base table after each job that merges and passes the base gate.
WITH typed AS (
    SELECT
        job, clean(project_id) AS project_id, project_key,
        clean(funding_scheme_id) AS funding_scheme_id, clean(leader_member_id) AS leader_member_id,
        clean(leader_organisation_id) AS leader_organisation_id, v.* EXCLUDE (project)
    FROM job_raw JOIN record_values v USING (project)
)
SELECT * FROM typed QUALIFY bool_and(project_id IS NOT NULL) OVER (PARTITION BY job)
