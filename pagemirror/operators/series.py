"""Accepted snapshots in run order, with each record compared across adjacent snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pagemirror.config import PROJECTS, ColumnSpec, Layout
from pagemirror.operators.narrowing import prefilter_by_keys
from pagemirror.operators.snapshots import LandedRuns
from pagemirror.runs import Run, join_runs
from pagemirror.runtime.frames import create_local_df

_STEP_SCHEMA = (
    "run_id bigint, step int, started_at timestamp_ntz, next_run_id bigint,"
    " next_started_at timestamp_ntz"
)


@dataclass(frozen=True)
class SnapshotSeries:
    """Records from consecutive snapshots. Keys are unique within each snapshot."""

    runs: list[Run]
    records: DataFrame
    layout: Layout = PROJECTS

    @classmethod
    def of_accepted(
        cls,
        landed_runs: LandedRuns,
        keep: Sequence[Column | str] = (),
        fields: Sequence[ColumnSpec] = (),
    ) -> SnapshotSeries:
        """Build a series from accepted runs. Absence from any other run does not imply a delete."""
        snapshots = landed_runs.snapshots(keep, fields)
        return cls(
            snapshots.accepted, snapshots.of(*snapshots.accepted), landed_runs.layout
        )

    def preceded_by(self, run: Run, snapshot_df: DataFrame) -> SnapshotSeries:
        """Return this series with an earlier snapshot prepended, which may lack some columns."""
        earlier_df = snapshot_df.withColumn("run_id", F.lit(run.run_id).cast("long"))
        records_df = self.records.unionByName(earlier_df, allowMissingColumns=True)
        return SnapshotSeries([run, *self.runs], records_df, self.layout)

    def steps(self) -> DataFrame:
        """Return each run's 1-based `step` and start time, plus the next run's id and start time."""
        rows = [
            (
                run.run_id,
                step,
                run.started_at,
                next_run and next_run.run_id,
                next_run and next_run.started_at,
            )
            for step, (run, next_run) in enumerate(
                zip_longest(self.runs, self.runs[1:]), start=1
            )
        ]
        return create_local_df(self.records.sparkSession, rows, _STEP_SCHEMA)

    def by_key(self) -> WindowSpec:
        """Return a per-key window in run order. No skew: a key has at most one row per run."""
        return Window.partitionBy(self.layout.key_column).orderBy("step")

    def sightings(self, previous: Sequence[str] = ()) -> DataFrame:
        """Add each record's step, lagged values and presence flags in a single shuffle by key.

        `appears` is true if the key is absent from the preceding snapshot. `vanishes` is true if
        a next snapshot exists and lacks the key. For `step`, `row_hash` and the columns in
        `previous`, `previous_<column>` holds the value from the key's previous occurrence.
        """
        key_window, step = self.by_key(), F.col("step")
        lag_columns = ["step", "row_hash", *previous]
        is_in_next_snapshot = F.lead(step).over(key_window).eqNullSafe(step + 1)
        return join_runs(self.records, self.steps()).withColumns(
            {
                **{
                    f"previous_{name}": F.lag(name).over(key_window)
                    for name in lag_columns
                },
                "appears": ~F.lag(step).over(key_window).eqNullSafe(step - 1),
                "vanishes": F.col("next_run_id").isNotNull() & ~is_in_next_snapshot,
            }
        )

    def with_payload(self, keys_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Join the records' `columns` onto a small, materialized DataFrame by `run_id` and key.

        Most records are unchanged between runs. Prefiltering drops them before their payload,
        such as the record text, is shuffled.
        """
        join_keys = ["run_id", self.layout.key_column]
        payloads_df = prefilter_by_keys(
            self.records.select(*join_keys, *columns), keys_df, join_keys
        )
        return keys_df.join(payloads_df, join_keys)

    def turnover(self, columns: Sequence[str]) -> DataFrame:
        """Return inserts and deletes between adjacent snapshots, tagged with the later `run_id`."""
        is_inserted = F.col("appears") & (F.col("step") > 1)

        def build_event(
            condition: Column, run_id_column: str, is_insert: bool
        ) -> Column:
            fields = F.col(run_id_column).alias("run_id"), F.lit(is_insert).alias(
                "is_insert"
            )
            return F.when(condition, F.struct(*fields))

        events = F.array(
            build_event(is_inserted, "run_id", True),
            build_event(F.col("vanishes"), "next_run_id", False),
        )
        return self.sightings().select(F.inline(F.array_compact(events)), *columns)
