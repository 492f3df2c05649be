"""Replay landed runs to rebuild a warehouse or report the effect of each run."""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pagemirror.errors import KeyValidationError
from pagemirror.operators.snapshots import LandedRuns, Snapshots
from pagemirror.plans.base import refresh_base
from pagemirror.plans.freshness import get_last_refresh
from pagemirror.plans.raw import MergeCounts, merge_snapshot
from pagemirror.runs import Run
from pagemirror.runtime.concurrency import map_concurrently
from pagemirror.runtime.scratch import short_lived_scratch
from pagemirror.sources.tables import Table
from pagemirror.sources.warehouse import Environment, Warehouse

log = logging.getLogger(__name__)

RunClock = Callable[[Run], datetime]


@dataclass(frozen=True)
class RunReport:
    """The result of one run and the state of its environment immediately afterwards.

    `outcome` is 'success', the verdict of a rejected run, or 'base_gate' if the raw merge
    succeeded but the base refresh failed key validation.
    """

    run: Run
    outcome: str
    merge: MergeCounts
    raw_rows: int
    base_rows: int
    refreshed_at: datetime | None


def end_of_run(run: Run) -> datetime:
    return run.ended_at or run.started_at


@short_lived_scratch()
def replay(
    warehouse: Warehouse, landed: LandedRuns, clock: RunClock = end_of_run
) -> list[RunReport]:
    """Apply each environment's runs to its tables in order, continuing past failed runs.

    Each page is parsed once, and all runs are validated together. Each merge reads only its own
    run's records. Environments are independent, so their jobs are submitted concurrently.
    """
    snapshots = landed.snapshots(keep=[landed.layout.text_column], by_run=True)
    verdicts = snapshots.verdict_of

    def replay_environment(name: str) -> list[RunReport]:
        runs = [(run, verdicts[run.run_id]) for run in landed.of(name).runs]
        return list(
            _apply_runs_in_order(warehouse.environment(name), runs, snapshots, clock)
        )

    env_names = sorted({run.environment for run in landed.runs})
    reports_per_env = map_concurrently(
        warehouse.root.spark, replay_environment, env_names
    )
    return [report for reports in reports_per_env for report in reports]


def _apply_runs_in_order(
    environment: Environment,
    runs: list[tuple[Run, str]],
    snapshots: Snapshots,
    clock: RunClock,
) -> Iterator[RunReport]:
    raw = environment.table("raw")
    base = environment.table("base")
    raw_rows = _row_count(raw)
    base_rows = _row_count(base)
    for run, verdict in runs:
        outcome, counts = verdict, MergeCounts()
        if verdict == "accepted":
            counts = merge_snapshot(
                raw, run.run_id, snapshots.of(run), environment.layout
            ).counts
            raw_rows += counts.n_inserted - counts.n_deleted
            try:
                base_rows = refresh_base(environment, clock=partial(clock, run)).n_rows
                outcome = "success"
            except KeyValidationError as error:
                outcome = "base_gate"
                log.error("run %d left the base table as it was: %s", run.run_id, error)
        else:
            log.error(
                "run %d was not merged: its snapshot is '%s'", run.run_id, verdict
            )
        yield RunReport(
            run, outcome, counts, raw_rows, base_rows, get_last_refresh(base)
        )


def _row_count(table: Table) -> int:
    return table.read().count() if table.exists() else 0
