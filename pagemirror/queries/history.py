"""Change tracking across accepted prod snapshots, and diffs between environments."""

from pyspark.sql import DataFrame, SparkSession

from pagemirror.config import PROJECTS
from pagemirror.operators.fields import base_rows
from pagemirror.plans.history import extend_change_feed, rebuild_history
from pagemirror.queries.inputs import read_landed
from pagemirror.reports import history, lineage
from pagemirror.runtime.concurrency import map_concurrently
from pagemirror.runtime.frames import create_empty_df
from pagemirror.sources.warehouse import create_sandbox


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert full snapshots into an append-only change feed of inserts, updates and deletes."""
    landed = read_landed(spark, data_dir).of("prod")
    return extend_change_feed(create_sandbox(spark).environment("prod"), landed).read()


def project_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each record with its validity period (SCD Type 2)."""
    landed = read_landed(spark, data_dir).of("prod")
    return rebuild_history(create_sandbox(spark).environment("prod"), landed).read()


def field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the typed fields that changed in each updated project, with old and new values."""
    return history.find_field_changes(read_landed(spark, data_dir).of("prod"))


def returning_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that disappeared from the source and later reappeared."""
    return history.find_reappearing_keys(read_landed(spark, data_dir).of("prod"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added fields, removed fields and JSON type changes between snapshots."""
    return history.detect_schema_drift(read_landed(spark, data_dir).of("prod"))


def award_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down changes in department award totals by new, withdrawn and revised projects."""
    return history.compute_award_restatements(read_landed(spark, data_dir).of("prod"))


def rekeyed_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match deletes and inserts caused by a project changing scheme, leader or organisation."""
    return lineage.find_rekeyed_projects(read_landed(spark, data_dir).of("prod"))


def project_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every key a project has had to one stable identifier."""
    return lineage.build_project_lineage(read_landed(spark, data_dir).of("prod"))


def environment_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the typed rows of the last accepted stage and prod runs."""
    landed = read_landed(spark, data_dir)

    def get_typed_rows(environment: str) -> DataFrame:
        snapshot = landed.of(environment).last_accepted()
        return (
            base_rows(snapshot.rows)
            if snapshot
            else create_empty_df(spark, PROJECTS.base_schema)
        )

    stage, prod = map_concurrently(spark, get_typed_rows, ["stage", "prod"])
    return history.diff_tables({"stage": stage, "prod": prod})
