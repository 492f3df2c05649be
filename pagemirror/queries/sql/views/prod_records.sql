SELECT * FROM keyed_snapshot JOIN prod_steps USING (run_id)
