SELECT * FROM prod_steps WHERE next_run_id IS NULL
