"""DataFrame operators shared by all jobs, reports and streams."""
