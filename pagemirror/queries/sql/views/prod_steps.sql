SELECT * FROM accepted_runs WHERE environment = 'prod'
