"""Merge landed snapshots into the raw table, or preview the changes as a dry run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemirror.config import PROJECTS
from pagemirror.operators.merge import classify_changes, preview_merges
from pagemirror.plans.raw import merge_snapshot
from pagemirror.queries.inputs import read_landed, create_environment_from_export
from pagemirror.runs import is_windowed, create_runs_df
from pagemirror.runtime.frames import create_empty_df
from pagemirror.sources.export import Export
from pagemirror.sources.warehouse import create_sandbox

_LABEL_SCHEMA = (
    "project_key string, change_type string, old_hash string, new_hash string"
)


def snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the last accepted prod snapshot and label all source and target keys by change type."""
    snapshot = read_landed(spark, data_dir).of("prod").last_accepted()
    if snapshot is None:
        return create_empty_df(spark, f"{_LABEL_SCHEMA}, project string")
    table = create_environment_from_export(
        create_sandbox(spark), "prod", data_dir
    ).table("raw")
    changes = merge_snapshot(table, snapshot.run.run_id, snapshot.rows).changes
    change_type = F.col("change_type")
    row_hash = F.col("row_hash")
    merged = (
        table.read()
        .join(changes, "project_key", "left")
        .select(
            "project_key",
            F.coalesce(change_type, F.lit("unchanged")).alias("change_type"),
            F.when(change_type.isNull(), row_hash)
            .otherwise(F.col("old_hash"))
            .alias("old_hash"),
            row_hash.alias("new_hash"),
            "project",
        )
    )
    return merged.unionByName(
        changes.where(change_type == "delete"), allowMissingColumns=True
    )


def upsert_last_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last accepted run that fetched only the last N pages, without deleting rows."""
    table = create_environment_from_export(
        create_sandbox(spark), "prod", data_dir
    ).table("raw")
    windowed_runs = read_landed(spark, data_dir).where(
        lambda run: is_windowed(run.last_n)
    )
    snapshot = windowed_runs.last_accepted()
    if snapshot is None:
        return table.read().select(
            *PROJECTS.raw_columns, F.lit("kept").alias("change_type")
        )
    changes = merge_snapshot(
        table, snapshot.run.run_id, snapshot.rows, delete_absent=False
    ).changes
    incoming = snapshot.rows.select("project_key").join(changes, "project_key", "left")
    labelled = table.read().join(
        incoming.fillna("unchanged", "change_type"), "project_key", "left"
    )
    return labelled.select(*PROJECTS.raw_columns, "change_type").fillna(
        "kept", "change_type"
    )


def merge_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each run's merge to detect snapshots that would delete valid rows."""
    landed = read_landed(spark, data_dir)
    existing = Export(spark, data_dir).read("raw_projects")
    runs = create_runs_df(spark, landed.runs)
    return preview_merges(existing, landed.snapshots().records, runs, "project_key")


def merge_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that merging the last accepted prod snapshot would insert."""
    return _get_pending_changes(spark, data_dir, "insert").select(
        "project_key", "new_hash"
    )


def merge_update_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that merging the last accepted prod snapshot would update."""
    return _get_pending_changes(spark, data_dir, "update").select(
        "project_key", "old_hash", "new_hash"
    )


def merge_delete_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that merging the last accepted prod snapshot would delete."""
    return _get_pending_changes(spark, data_dir, "delete").select(
        "project_key", "old_hash"
    )


def _get_pending_changes(
    spark: SparkSession, data_dir: str, change_type: str
) -> DataFrame:
    snapshot = read_landed(spark, data_dir).of("prod").last_accepted(with_text=False)
    if snapshot is None:
        return create_empty_df(spark, _LABEL_SCHEMA)
    changes = classify_changes(
        Export(spark, data_dir).read("raw_projects"), snapshot.rows, "project_key"
    )
    return changes.where(F.col("change_type") == change_type)
