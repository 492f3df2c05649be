-- The records inserted or deleted between two accepted prod snapshots, under the later run.
SELECT run_id, true AS is_insert, project FROM prod_records n
WHERE step > 1 AND NOT EXISTS (
    SELECT 1 FROM prod_records o WHERE o.step = n.step - 1 AND o.project_key = n.project_key
)
UNION ALL
SELECT next_run_id, false, project FROM prod_records o
WHERE next_run_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM prod_records n WHERE n.step = o.step + 1 AND n.project_key = o.project_key
)
