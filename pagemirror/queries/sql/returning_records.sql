SELECT
    n.project_key, n.run_id AS returned_run_id, arg_max(o.run_id, o.step) AS last_seen_run_id,
    min(n.step - o.step - 1)::INTEGER AS n_missed,
    arg_max(o.row_hash <> n.row_hash, o.step) AS content_changed
FROM prod_records n JOIN prod_records o ON o.project_key = n.project_key AND o.step < n.step
GROUP BY ALL HAVING n_missed > 0
