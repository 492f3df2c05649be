"""Change feed and version history for the raw table, which holds only the current state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemirror.operators.series import SnapshotSeries
from pagemirror.operators.snapshots import LandedRuns
from pagemirror.reports import history
from pagemirror.runs import Run, join_runs, filter_by_runs, create_runs_df
from pagemirror.runtime.frames import get_latest_per_key
from pagemirror.sources.tables import RunTable, Table
from pagemirror.sources.warehouse import Environment


def extend_change_feed(environment: Environment, landed_runs: LandedRuns) -> RunTable:
    """Append the changes of each accepted run after the feed's latest run, in run order.

    Only the new runs are parsed; the first is compared with the state reconstructed from the feed.
    Each run's changes are committed atomically and exactly once, so an interrupted job can be rerun.
    """
    layout = environment.layout
    feed = RunTable(
        environment.folder / "changes" / layout.table,
        f"run_id bigint, {layout.key_column} string, change_type string, old_hash string,"
        f" new_hash string, {layout.text_column} string",
    )
    feed_run_ids = set(feed.run_ids())
    n_processed = max(
        (
            position
            for position, run in enumerate(landed_runs.runs, 1)
            if run.run_id in feed_run_ids
        ),
        default=0,
    )
    processed_runs = landed_runs.runs[:n_processed]
    new_runs = landed_runs.runs[n_processed:]
    series = SnapshotSeries.of_accepted(
        landed_runs.only(*new_runs), [layout.text_column]
    )
    if pending_runs := series.runs:
        if processed_runs:
            series = series.preceded_by(
                processed_runs[-1],
                _get_active_keys(feed, processed_runs, layout.key_column),
            )
        changes_df = filter_by_runs(history.changes(series), pending_runs)
        feed.append(
            changes_df, batch="changes", run_order=[run.run_id for run in pending_runs]
        )
    return feed


def _get_active_keys(feed: RunTable, runs: list[Run], key_column: str) -> DataFrame:
    """Return the keys and row hashes that remain after replaying the entire change feed."""
    changes_df = join_runs(feed.read(), create_runs_df(feed.folder.spark, runs))
    order_columns = ["started_at", "run_id"]
    latest_df = get_latest_per_key(
        changes_df.select(key_column, "new_hash", *order_columns),
        [key_column],
        order_columns,
    )
    return latest_df.select(key_column, F.col("new_hash").alias("row_hash")).dropna()


def rebuild_history(environment: Environment, landed_runs: LandedRuns) -> Table:
    """Overwrite the `history` table with every version of every record."""
    table = environment.table("history")
    series = SnapshotSeries.of_accepted(landed_runs, [environment.layout.text_column])
    table.replace(history.versions(series))
    return table
