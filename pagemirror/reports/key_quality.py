"""Reports on key uniqueness and integrity, and the records that violate them."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemirror.config import PROJECTS, RECORD_KEY, Layout
from pagemirror.functions.cleansing import is_placeholder
from pagemirror.operators.fields import cleanse, extract_fields
from pagemirror.operators.gates import with_passed_flag
from pagemirror.operators.records import content_hash, with_record_key
from pagemirror.operators.skew import salted_join
from pagemirror.operators.snapshots import Snapshots
from pagemirror.runs import join_runs
from pagemirror.runtime.frames import create_local_df, unpivot_entries
from pagemirror.runtime.scratch import materialise


def build_key_validation_report(snapshots: Snapshots) -> DataFrame:
    """Return validation counts per run: one row for the id (duplicates allowed), one for the key."""
    layout = snapshots.layout
    checks = unpivot_entries(
        "column_name",
        {
            layout.id_field: {
                "null_count": F.col("null_ids"),
                "duplicate_count": F.lit(0),
            },
            layout.key_column: {
                name: F.col(name) for name in ("null_count", "duplicate_count")
            },
        },
    )
    report = snapshots.key_counts().select("run_id", "n_rows", checks)
    return with_passed_flag(
        report.select(
            "run_id", "column_name", "n_rows", "null_count", "duplicate_count"
        )
    )


def find_invalid_records(snapshots: Snapshots) -> DataFrame:
    """Find the records that fail their run's raw or base quality gate, with the first `reason`.

    All records with a duplicate key are listed, as none is known to be correct. Detection uses
    keys only; payloads are joined last, once Spark knows how few are needed.
    """
    layout = snapshots.layout
    records = snapshots.records
    group_keys = ["run_id", layout.key_column]
    record_id = F.col(layout.id_field)
    duplicate_keys = (
        records.groupBy(*group_keys, "row_hash")
        .count()
        .groupBy(group_keys)
        .agg(F.sum("count").alias("n_copies"), F.count("*").alias("n_versions"))
        .where(F.col("n_copies") > 1)
    )
    reason = (
        F.when(record_id.isNull(), "null_id")
        .when(is_placeholder(record_id), "placeholder_id")
        .when(F.col("n_versions") == 1, "duplicate_identical")
        .when(F.col("n_versions") > 1, "duplicate_conflict")
    )
    invalid_rows = materialise(
        salted_join(
            records, duplicate_keys, group_keys, spread_by=RECORD_KEY, how="left"
        )
        .where(reason.isNotNull())
        .select(*RECORD_KEY, layout.key_column, reason.alias("reason"), "n_copies")
        .fillna(1, "n_copies")
    )
    failing_runs = invalid_rows.select("run_id").distinct()
    payloads = join_runs(snapshots.index, failing_runs).select(
        *RECORD_KEY, layout.text_column
    )
    return payloads.join(invalid_rows, RECORD_KEY).select(
        *invalid_rows.columns, layout.text_column
    )


def find_id_collisions(raw: DataFrame) -> DataFrame:
    """Find project ids shared by multiple records, with distinct counts of their attributes."""
    with_titles = cleanse(
        extract_fields(raw, "project", PROJECTS.only("title").fields), ["title"]
    )
    return (
        with_titles.groupBy("project_id")
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("funding_scheme_id").alias("n_schemes"),
            F.count_distinct("leader_member_id").alias("n_leaders"),
            F.count_distinct("leader_organisation_id").alias("n_organisations"),
            F.count_distinct("title").alias("n_titles"),
        )
        .where(F.col("n_records") > 1)
    )


def profile_key_part_uniqueness(raw: DataFrame, layout: Layout = PROJECTS) -> DataFrame:
    """Profile the uniqueness of every non-empty subset of the key parts in a single scan."""
    parts = layout.key_parts
    subsets = [
        list(s) for size in range(len(parts)) for s in combinations(parts, size + 1)
    ]
    # Nulls become empty strings, as in the key, so a null marks a part outside the grouping set.
    label = F.concat_ws("+", *(F.when(F.col(part).isNotNull(), part) for part in parts))
    row_count = F.col("count")
    subset_stats = (
        raw.select(parts)
        .fillna("")
        .groupingSets(subsets, *parts)
        .count()
        .groupBy(label.alias("key_parts"))
        .agg(
            F.count("*").alias("n_values"),
            F.count_if(row_count > 1).alias("n_shared_values"),
            F.sum(F.when(row_count > 1, row_count)).alias("n_shared_rows"),
            F.max(row_count).alias("max_rows"),
        )
    )
    labels = create_local_df(
        raw.sparkSession, [["+".join(s)] for s in subsets], "key_parts string"
    )
    return labels.join(subset_stats, "key_parts", "left").fillna(0)


def audit_integrity(raw: DataFrame, layout: Layout = PROJECTS) -> DataFrame:
    """Find stored hashes, keys and key parts that differ from those recomputed from the payload."""
    audited_columns = ["row_hash", *layout.key_parts, layout.key_column]
    payloads = raw.select(
        layout.text_column, F.struct(*audited_columns).alias("stored")
    )
    derived = with_record_key(payloads, layout).withColumn(
        "row_hash", content_hash(layout.text_column)
    )

    def build_value_pair(name: str) -> dict[str, Column]:
        return {"stored_value": F.col("stored")[name], "derived_value": F.col(name)}

    return derived.select(
        F.col("stored")[layout.key_column].alias(layout.key_column),
        unpivot_entries(
            "column_name", {name: build_value_pair(name) for name in audited_columns}
        ),
    ).where(~F.col("stored_value").eqNullSafe(F.col("derived_value")))
