"""Streaming queries that replay an export to completion and return the resulting output table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemirror.config import PAGE_KEY, PROJECTS
from pagemirror.operators.envelopes import parse_envelopes
from pagemirror.runtime.frames import create_empty_df
from pagemirror.runtime.scratch import scratch_folder
from pagemirror.sources.export import Export
from pagemirror.sources.warehouse import create_sandbox
from pagemirror.streaming.arrivals import replay_as_stream
from pagemirror.streaming.landing import LandingStream
from pagemirror.streaming.monitors import (
    DuplicateKeyMonitor,
    FetchErrorMonitor,
    ProgressMonitor,
)
from pagemirror.streaming.records import RawUpsertStream, TypedRecordStream
from pagemirror.streaming.snapshots import SnapshotMergeStream

# Replay each table in several micro-batches to reproduce late-arriving data.
_N_BATCHES = 3


def _replay_table(export: Export, table: str, *order_by: str) -> DataFrame:
    return replay_as_stream(export.read(table), [*order_by, *PAGE_KEY], _N_BATCHES)


def stream_land_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest logged responses, landing each page once despite retries, duplicates and late data."""
    job = LandingStream(create_sandbox(spark).environment("all"))
    job.catch_up(
        _replay_table(Export(spark, data_dir), "api_responses", "logged_at", "attempt")
    )
    return parse_envelopes(job.landing.read()).select(
        *PAGE_KEY, "attempt", F.col("landed_at").alias("logged_at"), "n_records"
    )


def stream_fetch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate per host in five-minute windows."""
    job = FetchErrorMonitor(scratch_folder(spark))
    job.catch_up(
        _replay_table(Export(spark, data_dir), "api_responses", "logged_at", "attempt")
    )
    return job.table.read()


def stream_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each landed page directly into cleansed, typed rows."""
    job = TypedRecordStream(scratch_folder(spark))
    job.catch_up(Export(spark, data_dir).stream("landed_pages"))
    return job.table.read()


def stream_raw_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert prod pages incrementally, keeping the latest record per key."""
    export = Export(spark, data_dir)
    job = RawUpsertStream(scratch_folder(spark), export, "prod")
    job.catch_up(export.stream("landed_pages"))
    return job.table.read().select(*PROJECTS.raw_columns, "run_id")


def stream_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on duplicate keys while a run is still being ingested."""
    job = DuplicateKeyMonitor(scratch_folder(spark))
    job.catch_up(Export(spark, data_dir).stream("landed_pages"))
    return job.alerts.read()


def stream_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track ingestion progress and completion time per run and listing."""
    export = Export(spark, data_dir)
    job = ProgressMonitor(scratch_folder(spark), export)
    job.catch_up(export.stream("landed_pages"))
    return job.progress()


def stream_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each run into its environment's raw table as soon as the run is accepted."""
    export = Export(spark, data_dir)
    job = SnapshotMergeStream(create_sandbox(spark), export)
    job.catch_up(_replay_table(export, "landed_pages", "landed_at"))

    dfs = [
        create_empty_df(
            spark, f"environment string, run_id bigint, {PROJECTS.raw_schema}"
        )
    ]
    for env_name in {run.environment for run in export.runs()}:
        raw = job.raw_table(env_name).read_or_empty(PROJECTS.raw_schema)
        dfs.append(raw.select(F.lit(env_name), F.lit(job.merged_run_id(env_name)), "*"))
    return reduce(DataFrame.union, dfs)
