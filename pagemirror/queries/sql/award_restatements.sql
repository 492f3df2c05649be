WITH amounts AS (
    SELECT step, project_key, department, coalesce(award_amount, 0) AS amount
    FROM snapshot_base JOIN prod_steps USING (run_id)
),
movements AS (
    SELECT a.step, a.department, 0 AS opening, if(o.step IS NULL, a.amount, 0) AS inserted,
        0 AS deleted, a.amount AS closing
    FROM amounts a LEFT JOIN amounts o ON o.project_key = a.project_key AND o.step = a.step - 1
    UNION ALL
    SELECT a.step + 1, a.department, a.amount, 0, if(n.step IS NULL, a.amount, 0), 0
    FROM amounts a LEFT JOIN amounts n ON n.project_key = a.project_key AND n.step = a.step + 1
)
SELECT
    run_id, department, sum(opening)::BIGINT AS opening_award,
    sum(inserted)::BIGINT AS inserted_award, sum(deleted)::BIGINT AS deleted_award,
    (sum(closing) - opening_award - inserted_award + deleted_award)::BIGINT AS restated_award,
    sum(closing)::BIGINT AS closing_award
FROM movements JOIN prod_steps USING (step) WHERE step > 1 GROUP BY run_id, department
