"""Entry points that run one job, report or stream over an export (see `sources.export`).

Each takes `(spark, data_dir)` and returns a DataFrame. The export is read-only: all writes go to
a sandbox warehouse, so jobs can safely be dry-run against production data.
"""
