"""Merge each run's full snapshot, including deletes, as soon as its last page lands."""

from functools import partial

from pyspark.sql import DataFrame

from pagemirror.operators import paging
from pagemirror.operators.records import is_page_header
from pagemirror.operators.snapshots import HEADER_COLUMNS, Snapshots, index_pages
from pagemirror.plans.raw import RUN_PROPERTY, merge_snapshot
from pagemirror.runs import Run, create_runs_df
from pagemirror.runtime.concurrency import map_concurrently
from pagemirror.runtime.frames import create_empty_df
from pagemirror.sources.export import Export
from pagemirror.sources.landing import PAGE_SCHEMA
from pagemirror.sources.tables import RunTable, Table
from pagemirror.sources.warehouse import Warehouse
from pagemirror.streaming.job import ScheduledJob


class SnapshotMergeStream(ScheduledJob):
    """Syncs each environment's raw table to its latest accepted run, based on the pages so far.

    Each page is parsed once, on arrival, into an index partitioned by run. A batch checks only the
    affected listings and records those that are complete. A run is fully validated only once it has
    a completion record for every listing, and only if it isn't older than the currently merged run.
    """

    def __init__(self, warehouse: Warehouse, control: Export):
        super().__init__(
            warehouse.root / "streams" / "snapshot_merge", control, warehouse.layout
        )
        self._warehouse = warehouse
        self._whole = RunTable(
            self.folder / "whole_listings", "run_id bigint, listing_id bigint"
        )
        empty_pages_df = create_empty_df(warehouse.root.spark, PAGE_SCHEMA)
        self._index = RunTable(
            self.folder / "index", self.prepare(empty_pages_df).schema.toDDL()
        )

    def raw_table(self, environment: str) -> Table:
        return self._warehouse.environment(environment).table("raw")

    def merged_run_id(self, environment: str) -> int | None:
        """Return the ID of the run currently merged into the environment's raw table, if any."""
        run_id = self.raw_table(environment).properties().get(RUN_PROPERTY)
        return int(run_id) if run_id else None

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return index_pages(stream_df, self.layout, keep=[self.layout.text_column])

    def apply_batch(
        self, batch_df: DataFrame, batch_id: int, runs: list[Run]
    ) -> set[int]:
        run_ids = self._index.append(batch_df, batch_id)
        affected_runs = [run for run in runs if run.run_id in run_ids]
        self._judge(self._possibly_complete(affected_runs, batch_id), runs)
        return set(run_ids) - {run.run_id for run in runs}

    def take_up(self, runs: list[Run]) -> None:
        self._judge(self._possibly_complete(runs), self.control.runs())

    def _possibly_complete(
        self, runs: list[Run], batch_id: int | None = None
    ) -> list[Run]:
        """Record completed listings and return the runs with enough completion records.

        If `batch_id` is given, only the listings affected by that batch are checked.
        """
        run_ids = [run.run_id for run in runs]
        progress_df = paging.compute_affected_listing_progress(
            self._index.read(run_ids).where(is_page_header()).select(HEADER_COLUMNS),
            self._index.read(run_ids, batch_id),
            create_runs_df(self.folder.spark, runs),
        )
        self._whole.append(progress_df.where(paging.is_listing_complete()), batch_id)
        completion_counts = dict(
            self._whole.read(run_ids).groupBy("run_id").count().collect()
        )
        n_listings = self.control.read("listings").count()
        return [
            run for run in runs if completion_counts.get(run.run_id, 0) >= n_listings
        ]

    def _judge(self, candidates: list[Run], runs: list[Run]) -> None:
        merged_run_ids = {
            env: self.merged_run_id(env) for env in {run.environment for run in runs}
        }
        eligible_runs = [
            run
            for run in _drop_superseded_runs(runs, merged_run_ids)
            if run in candidates
        ]
        if not eligible_runs:
            return
        snapshots = self._snapshots(eligible_runs)
        latest_accepted = {run.environment: run for run in snapshots.accepted}
        map_concurrently(
            self.folder.spark, partial(self._merge, snapshots), latest_accepted.values()
        )
        for run in eligible_runs:
            if (
                run.run_id == merged_run_ids[run.environment]
                and run.environment not in latest_accepted
            ):
                self._withdraw(run, runs[: runs.index(run)])

    def _withdraw(self, run: Run, earlier_runs: list[Run]) -> None:
        """Roll back to the previous accepted run after a late page changes `run`'s expected pages."""
        snapshots = self._snapshots(
            [r for r in earlier_runs if r.environment == run.environment]
        )
        if snapshots.accepted:
            self._merge(snapshots, snapshots.accepted[-1])
        else:
            empty_df = create_empty_df(self.folder.spark, self.layout.raw_schema)
            self.raw_table(run.environment).replace(empty_df, {RUN_PROPERTY: ""})

    def _snapshots(self, runs: list[Run]) -> Snapshots:
        index_df = self._index.read(run.run_id for run in runs)
        return Snapshots(runs, self.control.read("listings"), index_df, self.layout)

    def _merge(self, snapshots: Snapshots, run: Run) -> None:
        merge_snapshot(
            self.raw_table(run.environment), run.run_id, snapshots.of(run), self.layout
        )


def _drop_superseded_runs(
    runs: list[Run], merged_run_ids: dict[str, int | None]
) -> list[Run]:
    """Filter out runs that precede their environment's currently merged run."""
    positions = {run.run_id: i for i, run in enumerate(runs)}
    return [
        run
        for i, run in enumerate(runs)
        if i >= positions.get(merged_run_ids[run.environment], 0)
    ]
