SELECT n.run_id, n.project_key, n.column_name,
    o.typed_value AS old_value, n.typed_value AS new_value
FROM snapshot_cells n JOIN prod_steps s USING (run_id)
JOIN snapshot_cells o
    ON o.run_id = s.previous_run_id AND o.project_key = n.project_key
    AND o.column_name = n.column_name
WHERE o.typed_value IS DISTINCT FROM n.typed_value
