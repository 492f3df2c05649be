"""Project lineage across key changes, which a merge treats as a delete and an insert."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemirror.operators.components import connected_components
from pagemirror.operators.series import SnapshotSeries
from pagemirror.operators.skew import salted_join
from pagemirror.operators.snapshots import LandedRuns


def find_rekeyed_projects(landed: LandedRuns) -> DataFrame:
    """Find ids with exactly one deleted and one inserted key in a run, and flag the changed parts."""
    columns = landed.layout.identity_columns
    key_changes = SnapshotSeries.of_accepted(landed).turnover(columns).fillna("")
    old, new = F.col("old"), F.col("new")

    def has_changed(part: str) -> Column:
        return old[part] != new[part]

    return _find_one_to_one_replacements(
        key_changes, ["run_id", "project_id"], F.struct(*columns)
    ).select(
        "run_id",
        "project_id",
        old["project_key"].alias("old_key"),
        new["project_key"].alias("new_key"),
        has_changed("funding_scheme_id").alias("scheme_changed"),
        has_changed("leader_member_id").alias("leader_changed"),
        has_changed("leader_organisation_id").alias("organisation_changed"),
    )


def build_project_lineage(landed: LandedRuns) -> DataFrame:
    """Map every key from an accepted snapshot to a stable identifier: its lineage's lowest key.

    A deleted and an inserted key are linked if they share an id or title that no other delete or
    insert in the run has. A lineage is a connected component of the resulting graph.
    """
    series = SnapshotSeries.of_accepted(
        landed, fields=landed.layout.only("title").fields
    )
    match_values = (
        series.turnover(["project_key", "project_id", "title"])
        .unpivot(
            ["run_id", "is_insert", "project_key"],
            ["project_id", "title"],
            "kind",
            "clue",
        )
        .where(F.col("clue").isNotNull())
    )
    edges = _find_one_to_one_replacements(
        match_values, ["run_id", "kind", "clue"], F.col("project_key")
    )
    components = connected_components(edges.select("old", "new").toDF("a", "b"))
    lineages = components.groupBy("component").agg(
        F.min("node").alias("lineage_key"), F.count("*").alias("n_keys")
    )
    linked_keys = salted_join(components, lineages, ["component"], spread_by=["node"])

    is_latest = F.col("run_id").isin([run.run_id for run in series.runs[-1:]])
    keys = series.records.groupBy("project_key").agg(
        F.bool_or(is_latest).alias("is_current")
    )
    return keys.join(linked_keys, F.col("project_key") == F.col("node"), "left").select(
        "project_key",
        F.coalesce("lineage_key", "project_key").alias("lineage_key"),
        F.coalesce("n_keys", F.lit(1)).alias("n_keys"),
        "is_current",
    )


def _find_one_to_one_replacements(
    key_changes: DataFrame, group_keys: Sequence[str], value: Column
) -> DataFrame:
    """Return groups with exactly one delete and one insert, with their values as `old` and `new`.

    Aggregating instead of self-joining avoids a row explosion on a catch-all id or generic title.
    """
    is_insert = F.col("is_insert")
    return (
        key_changes.groupBy(*group_keys)
        .agg(
            F.max(F.when(~is_insert, value)).alias("old"),
            F.max(F.when(is_insert, value)).alias("new"),
            ((F.count("*") == 2) & (F.count_if(is_insert) == 1)).alias("is_swap"),
        )
        .where("is_swap")
    )
