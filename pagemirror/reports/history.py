"""How records change from one accepted snapshot to the next."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemirror.config import PROJECTS, Layout
from pagemirror.functions.json_text import top_level_types
from pagemirror.operators.series import SnapshotSeries
from pagemirror.operators.snapshots import LandedRuns
from pagemirror.runs import join_runs
from pagemirror.runtime.frames import one_row_each, sum_or_zero
from pagemirror.runtime.scratch import materialise


def _is_rewritten() -> Column:
    return F.col("row_hash") != F.col("previous_row_hash")


def changes(series: SnapshotSeries) -> DataFrame:
    """The inserts, updates and deletes that lead from nothing through every snapshot in turn."""
    key = series.layout.key_column
    text = series.layout.text_column
    appears = F.col("appears")
    kind = F.col("change_type")
    arrival = F.when(appears, "insert").when(_is_rewritten(), "update")
    kinds = F.array_compact(F.array(arrival, F.when(F.col("vanishes"), "delete")))
    is_delete = kind == "delete"
    old_hash = F.when(is_delete, F.col("row_hash")).when(
        ~appears, F.col("previous_row_hash")
    )
    events = materialise(
        series.sightings()
        .withColumn("change_type", F.explode(kinds))
        .select(
            F.when(is_delete, F.col("next_run_id"))
            .otherwise(F.col("run_id"))
            .alias("run_id"),
            key,
            kind,
            old_hash.alias("old_hash"),
            F.when(~is_delete, F.col("row_hash")).alias("new_hash"),
        )
    )
    arrivals = series.with_payload(events.where(~is_delete), [text])
    return arrivals.unionByName(events.where(is_delete), allowMissingColumns=True)


def versions(series: SnapshotSeries) -> DataFrame:
    """One row per unbroken stretch of snapshots in which a key has the same content."""
    key = series.layout.key_column
    text = series.layout.text_column
    opens_version = F.col("appears") | _is_rewritten()
    periods = materialise(
        series.sightings()
        .withColumn(
            "version_nr", F.count_if(opens_version).over(series.by_key()).cast("int")
        )
        .groupBy(key, "version_nr")
        .agg(
            F.min("started_at").alias("valid_from"),
            F.max_by("next_started_at", "step").alias("valid_to"),
            F.max("row_hash").alias("row_hash"),
            F.min_by("run_id", "step").alias("run_id"),
        )
    )
    return series.with_payload(periods, [text]).drop("run_id")


def returns(landed: LandedRuns) -> DataFrame:
    """Each time a key is back after one or more snapshots without it."""
    sightings = SnapshotSeries.of_accepted(landed).sightings(previous=["run_id"])
    n_missed = F.col("step") - F.col("previous_step") - 1
    return sightings.where(n_missed > 0).select(
        landed.layout.key_column,
        F.col("run_id").alias("returned_run_id"),
        F.col("previous_run_id").alias("last_seen_run_id"),
        n_missed.alias("n_missed"),
        _is_rewritten().alias("content_changed"),
    )


def field_changes(landed: LandedRuns) -> DataFrame:
    """Each typed field that differs between two consecutive snapshots, with both values."""
    layout = landed.layout
    series = SnapshotSeries.of_accepted(landed, fields=layout.fields)
    key, names = layout.key_column, layout.field_names
    sightings = series.sightings(previous=["run_id"]).where(
        ~F.col("appears") & _is_rewritten()
    )
    updates = materialise(sightings.select(key, "run_id", "previous_run_id"))

    def values_in(run_id: str, side: str) -> DataFrame:
        wanted = updates.select(key, run_id, "run_id").toDF(
            key, "run_id", "update_run_id"
        )
        found = series.with_payload(wanted, names)
        return found.select("update_run_id", key, F.struct(*names)).toDF(
            "run_id", key, side
        )

    def both_values(name: str) -> dict[str, Column]:
        return {
            f"{side}_value": F.col(side)[name].cast("string") for side in ("old", "new")
        }

    return (
        values_in("previous_run_id", "old")
        .join(values_in("run_id", "new"), ["run_id", key])
        .select(
            "run_id",
            key,
            one_row_each("column_name", {n: both_values(n) for n in names}),
        )
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def schema_drift(landed: LandedRuns) -> DataFrame:
    """Per snapshot, top-level field and JSON type: whether it is new, kept or gone."""
    types = top_level_types(F.col(landed.layout.text_column)).alias("types")
    series = SnapshotSeries.of_accepted(landed, keep=[types])
    group = ["field_name", "json_type"]
    counts = (
        series.records.select("run_id", F.explode("types").alias(*group))
        .groupBy("run_id", *group)
        .agg(F.count("*").alias("n_records"), F.count("*").alias("n_before"))
    )
    is_first = F.col("step") == 1
    drift = (
        F.when(is_first, "first")
        .when(F.col("n_before") == 0, "new")
        .when(F.col("n_records") == 0, "gone")
        .otherwise("kept")
    )
    return _carry_forward(series, counts, group, carried=["n_before"]).select(
        "run_id",
        *group,
        "n_records",
        F.when(~is_first, F.col("n_before")).alias("n_before"),
        drift.alias("drift"),
    )


def award_restatements(landed: LandedRuns) -> DataFrame:
    """Per snapshot and department: the bridge from the previous award total to the present one."""
    series = SnapshotSeries.of_accepted(
        landed, fields=landed.layout.only("department", "award_amount").fields
    )
    amount = F.col("award_amount")
    totals = (
        series.sightings()
        .groupBy("run_id", "department")
        .agg(
            F.sum(amount).alias("closing_award"),
            F.sum(F.when(F.col("appears"), amount)).alias("inserted_award"),
            F.sum(amount).alias("opening_award"),
            F.sum(F.when(F.col("vanishes"), amount)).alias("deleted_award"),
        )
    )
    bridge = _carry_forward(
        series, totals, ["department"], ["opening_award", "deleted_award"]
    )
    explained = (
        F.col("opening_award") + F.col("inserted_award") - F.col("deleted_award")
    )
    return bridge.where(F.col("step") > 1).select(
        "run_id",
        "department",
        "opening_award",
        "inserted_award",
        "deleted_award",
        (F.col("closing_award") - explained).alias("restated_award"),
        "closing_award",
    )


def _carry_forward(
    series: SnapshotSeries,
    totals: DataFrame,
    group: Sequence[str],
    carried: Sequence[str],
) -> DataFrame:
    """Move the `carried` measures of per-run totals to the next run, and add each run's `step`.

    A group that only one of two neighbouring runs has gets zeros for the other's measures.
    """
    steps = series.steps()
    shift = F.col("shift")
    measures = [
        sum_or_zero(F.when(shift == int(name in carried), F.col(name))).alias(name)
        for name in totals.columns
        if name not in ("run_id", *group)
    ]
    per_step = (
        join_runs(totals, steps)
        .withColumn("shift", F.explode(F.lit([0, 1])))
        .groupBy((F.col("step") + shift).alias("step"), *group)
        .agg(*measures)
    )
    return join_runs(per_step, steps.select("run_id", "step"), on="step")


def table_diff(sides: dict[str, DataFrame], layout: Layout = PROJECTS) -> DataFrame:
    """The keys on which two named base tables differ: 'only_<name>', or in which 'values'."""
    (left_name, left), (right_name, right) = sides.items()
    key = layout.key_column

    def packed(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(key, F.struct(*layout.field_names).alias(name))

    a, b = F.col("a"), F.col("b")
    names = [
        F.when(~a[name].eqNullSafe(b[name]), name)
        for name in sorted(layout.field_names)
    ]
    one_sided = F.when(b.isNull(), f"only_{left_name}").when(
        a.isNull(), f"only_{right_name}"
    )
    return (
        packed(left, "a")
        .join(packed(right, "b"), key, "full")
        .where(~a.eqNullSafe(b))
        .select(
            key,
            one_sided.otherwise("values").alias("difference"),
            F.when(one_sided.isNull(), F.concat_ws(",", *names)).alias(
                "differing_fields"
            ),
        )
    )
