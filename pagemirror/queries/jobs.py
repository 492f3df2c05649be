"""Dry runs of the jobs, replaying the request log instead of calling the API.

Each returns the job's output table. If a job rejects its input, the error is logged rather than
raised, since the unchanged table is the expected result.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import astuple
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemirror.config import PROJECTS
from pagemirror.errors import IngestError
from pagemirror.operators.fields import base_rows
from pagemirror.plans import base, enriched, raw
from pagemirror.plans.ingest import ingest
from pagemirror.plans.replay import RunReport, end_of_run, replay
from pagemirror.queries.inputs import (
    read_landed,
    read_table,
    create_environment_from_export,
)
from pagemirror.runs import Run, filter_by_runs
from pagemirror.runtime.frames import create_empty_df, create_local_df
from pagemirror.runtime.scratch import materialise
from pagemirror.sources.export import Export
from pagemirror.sources.fetch import ReplaySource
from pagemirror.sources.landing import PageFiles
from pagemirror.sources.warehouse import Environment, Warehouse, create_sandbox

log = logging.getLogger(__name__)


@contextmanager
def logging_refusal() -> Iterator[None]:
    """Suppress an `IngestError` raised in the block and log it as a warning."""
    try:
        yield
    except IngestError as error:
        log.warning("job refused its input: %s", error)


def _ingest(environment: Environment, export: Export, run: Run) -> None:
    source = ReplaySource(export.read("api_responses"))
    listings = export.read("listings")
    with logging_refusal():
        ingest(
            environment, run.run_id, listings, source, run.last_n, delete_absent=True
        )


def _ingest_latest(warehouse: Warehouse, env_name: str, data_dir: str) -> DataFrame:
    export = Export(warehouse.root.spark, data_dir)
    environment = create_environment_from_export(warehouse, env_name, data_dir)
    if runs := export.runs(env_name):
        _ingest(environment, export, runs[-1])
    return environment.table("base").read_or_empty(PROJECTS.base_schema)


def ingest_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the latest prod run: list, fetch, land, merge, cast and record the refresh time."""
    return _ingest_latest(create_sandbox(spark), "prod", data_dir)


def ingest_last_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest only the last N pages for the latest dev run, leaving prod unchanged."""
    warehouse = create_sandbox(spark)
    create_environment_from_export(warehouse, "prod", data_dir)
    return _ingest_latest(warehouse, "dev", data_dir)


def resume_stopped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the latest prod run from its already landed pages and return the raw table."""
    export = Export(spark, data_dir)
    environment = create_environment_from_export(
        create_sandbox(spark), "prod", data_dir
    )
    if runs := export.runs("prod"):
        environment.landing.adopt(
            filter_by_runs(export.read("landed_pages"), runs[-1:])
        )
        _ingest(environment, export, runs[-1])
    return environment.table("raw").read().select(PROJECTS.raw_columns)


def refresh_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest finished prod run into the raw table, reading one JSON file per page."""
    environment = create_environment_from_export(
        create_sandbox(spark), "prod", data_dir
    )
    finished = (
        read_landed(spark, data_dir)
        .of("prod")
        .where(lambda run: run.ended_at is not None)
    )
    if finished.runs:
        run = finished.runs[-1]
        files = PageFiles(environment.folder / "page_files")
        files.write(filter_by_runs(finished.pages, [run]))
        expected_pages = materialise(finished.only(run).expected_pages())
        with logging_refusal():
            raw.refresh_raw(environment, run.run_id, expected_pages, files)
    return environment.table("raw").read().select(PROJECTS.raw_columns)


def refresh_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the base table from the raw table, validate its keys and record the refresh time."""
    environment = create_environment_from_export(
        create_sandbox(spark), "prod", data_dir
    )
    with logging_refusal():
        base.refresh_base(environment, source_layer="raw", target_layer="base")
    return environment.table("base").read_or_empty(PROJECTS.base_schema)


def refresh_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the base table, then publish it enriched with duration, team size and products."""
    environment = create_environment_from_export(
        create_sandbox(spark), "prod", data_dir
    )
    with logging_refusal():
        base.refresh_base(environment)
        return enriched.refresh_enriched(environment).read()
    empty_base = create_empty_df(spark, PROJECTS.base_schema)
    return enriched.build_enriched_rows(empty_base, environment.table("raw").read())


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table from the catalog by its qualified name (environment, layer and name)."""
    table = create_environment_from_export(
        create_sandbox(spark), "prod", data_dir
    ).table("raw")
    return spark.table(table.qualified_name).select(PROJECTS.raw_columns)


def create_on_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first stage run into an empty environment, then again after a simulated restart."""
    initial = create_sandbox(spark)
    restarted = create_sandbox(spark, root=initial.root)
    stage = read_landed(spark, data_dir).of("stage")
    if snapshot := stage.only(*stage.runs[:1]).last_accepted():
        for warehouse in (initial, restarted):
            table = warehouse.environment("stage").table("raw")
            raw.merge_snapshot(table, snapshot.run.run_id, snapshot.rows)
    return (
        restarted.environment("stage").table("raw").read_or_empty(PROJECTS.raw_schema)
    )


def incremental_base_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch the base table from the last accepted prod snapshot and label rows by change type."""
    existing = read_table(spark, data_dir, "raw_projects")
    table = create_sandbox(spark).environment("prod").table("base")
    table.replace(base_rows(existing))
    applied = create_empty_df(spark, "project_key string, change_type string")
    if snapshot := read_landed(spark, data_dir).of("prod").last_accepted():
        changes = raw.plan_merge(existing, snapshot.rows).changes
        with logging_refusal():
            base.patch_base(table, changes, snapshot.rows)
            applied = changes.select(applied.columns)
    labelled = (
        table.read()
        .join(applied, "project_key", "left")
        .fillna("unchanged", "change_type")
    )
    return labelled.select(*PROJECTS.base_columns, "change_type")


def restore_raw_as_of(
    spark: SparkSession, data_dir: str, lookback: timedelta = timedelta(days=21)
) -> DataFrame:
    """Restore the prod raw table from landed pages, as of `lookback` before the latest run."""
    landed = read_landed(spark, data_dir).of("prod")
    environment = create_sandbox(spark).environment("prod")
    restored_run = None
    if landed.runs:
        as_of = landed.runs[-1].started_at - lookback
        restored_run = raw.restore_raw(
            environment, landed, as_of, target_layer="restored"
        )
    run_id = F.lit(restored_run.run_id if restored_run else None).cast("long")
    rows = environment.table("restored").read_or_empty(PROJECTS.raw_schema)
    return rows.withColumn("run_id", run_id)


def _replay(spark: SparkSession, data_dir: str) -> list[RunReport]:
    warehouse = create_sandbox(spark)
    create_environment_from_export(warehouse, "prod", data_dir)
    return replay(warehouse, read_landed(spark, data_dir), clock=end_of_run)


def replay_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all landed runs in order per environment and report their outcomes and row counts."""
    rows = [
        (
            r.run.run_id,
            r.run.environment,
            r.outcome,
            *astuple(r.merge),
            r.raw_rows,
            r.base_rows,
        )
        for r in _replay(spark, data_dir)
    ]
    return create_local_df(
        spark,
        rows,
        "run_id bigint, environment string, outcome string, n_inserted bigint, n_updated bigint,"
        " n_deleted bigint, raw_rows bigint, base_rows bigint",
    )


def freshness_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all landed runs and report the base table's last refresh time after each."""

    def age_seconds(report: RunReport) -> int | None:
        if report.refreshed_at is None:
            return None
        return (end_of_run(report.run) - report.refreshed_at) // timedelta(seconds=1)

    rows = [
        (
            r.run.run_id,
            r.run.environment,
            r.refreshed_at,
            r.outcome == "success",
            age_seconds(r),
        )
        for r in _replay(spark, data_dir)
    ]
    return create_local_df(
        spark,
        rows,
        "run_id bigint, environment string, refreshed_at timestamp_ntz, advanced boolean,"
        " age_seconds bigint",
    )
