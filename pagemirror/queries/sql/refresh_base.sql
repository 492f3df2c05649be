SELECT * FROM raw_base WHERE (SELECT passed FROM raw_base_gate)
