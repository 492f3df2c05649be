"""Key validation checks and the run verdicts derived from them."""

from pyspark.sql import DataFrame, SparkSession

from pagemirror.config import PROJECTS
from pagemirror.operators.gates import key_counts, count_nulls, with_passed_flag
from pagemirror.plans.rejects import quarantine
from pagemirror.queries.inputs import read_landed, read_table
from pagemirror.reports import key_quality
from pagemirror.sources.export import Export
from pagemirror.sources.warehouse import create_sandbox


def key_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing ids and duplicate keys per snapshot. `require_id_and_key` raises on these."""
    return key_quality.build_key_validation_report(
        read_landed(spark, data_dir).snapshots()
    )


def key_gate_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the two-column composite key of `lineitem` for nulls and duplicates."""
    lineitem = read_table(spark, data_dir, "lineitem")
    return with_passed_flag(key_counts(lineitem, ["l_orderkey", "l_linenumber"]))


def null_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each identity column of the raw table. Empty strings are not counted."""
    raw = Export(spark, data_dir).read("raw_projects")
    return count_nulls(raw, PROJECTS.identity_columns)


def duplicate_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicated values in each identity column of the raw table."""
    raw = Export(spark, data_dir).read("raw_projects")
    unpivoted = raw.unpivot([], PROJECTS.identity_columns, "column_name", "value")
    counts = key_counts(unpivoted, ["value"], by=["column_name"])
    return counts.select("column_name", "duplicate_count", "duplicate_rows")


def run_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each run's landed snapshot is safe to merge, with any rejection reason."""
    return read_landed(spark, data_dir).snapshots().verdicts()


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records that make a run fail validation to a quarantine table and return them."""
    return quarantine(create_sandbox(spark), read_landed(spark, data_dir))


def project_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find natural ids shared by multiple projects and report how those projects differ."""
    return key_quality.find_id_collisions(read_table(spark, data_dir, "raw_projects"))


def key_part_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the uniqueness of each combination of key columns."""
    return key_quality.profile_key_part_uniqueness(
        Export(spark, data_dir).read("raw_projects")
    )


def raw_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored keys and hashes that would cause spurious or missed changes in a merge."""
    return key_quality.audit_integrity(read_table(spark, data_dir, "raw_projects"))
