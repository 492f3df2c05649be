"""Explode pages into records and derive each record's key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemirror.config import PROJECTS, RECORD_KEY
from pagemirror.functions.members import filter_leaders
from pagemirror.operators.fields import extract_fields
from pagemirror.operators.records import (
    explode_members,
    id_specs,
    extract_keyed_records,
    split_records,
    with_record_key,
)
from pagemirror.queries.inputs import read_landed, read_table


def explode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per landed record, with its compact JSON string and content hash."""
    records = split_records(read_table(spark, data_dir, "landed_pages"))
    return records.select(*RECORD_KEY, "project", "row_hash")


def record_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed records and distinct runs for each content hash."""
    records = split_records(read_table(spark, data_dir, "landed_pages"))
    return (
        records.groupBy("row_hash")
        .agg(
            F.count("row_hash").alias("n_copies"),
            F.count_distinct("run_id").alias("n_runs"),
        )
        .where(F.col("n_copies") > 0)
    )


def extract_record_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each landed record's natural id and funding scheme as unmodified source strings."""
    records = split_records(read_table(spark, data_dir, "landed_pages"))
    records_with_ids = extract_fields(records, "project", id_specs(PROJECTS))
    return records_with_ids.select(*RECORD_KEY, "project_id", "funding_scheme_id")


def parse_nested_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each raw record's members into typed rows and flag the leaders."""
    return explode_members(read_table(spark, data_dir, "raw_projects"))


def filter_members_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all leaders of each raw record, not only the primary one."""
    members = parse_nested_members(spark, data_dir)
    return members.where("is_leader").drop("member_role", "is_leader")


def pick_primary_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed record's leader count and the primary leader used in its key."""
    keyed = extract_keyed_records(read_table(spark, data_dir, "landed_pages"))
    n_leaders = F.coalesce(
        F.array_size(filter_leaders(F.col("members"), PROJECTS.members)), F.lit(0)
    )
    return keyed.select(
        *RECORD_KEY, n_leaders.alias("n_leaders"), *PROJECTS.members.leader_columns
    )


def keyed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed record's hash, key columns and composite key, without validation."""
    keyed = extract_keyed_records(read_table(spark, data_dir, "landed_pages"))
    return keyed.select(*RECORD_KEY, *PROJECTS.raw_columns).drop("project")


def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each stored key to the composite key and key columns derived with the current rules."""
    raw = read_table(spark, data_dir, "raw_projects")
    rekeyed = with_record_key(
        raw.select("project", F.col("project_key").alias("stored_key"))
    )
    return rekeyed.select("stored_key", *PROJECTS.identity_columns)


def keyed_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot of every accepted run, with the seven columns of the raw table."""
    snapshots = read_landed(spark, data_dir).snapshots(keep=["project"])
    return snapshots.of(*snapshots.accepted).select("run_id", *PROJECTS.raw_columns)
