"""Ingestion job runs, held as plain Python objects because they drive control flow."""

from collections.abc import Iterable
from dataclasses import astuple, dataclass, fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pagemirror.runtime.frames import create_local_df

RUN_SCHEMA = (
    "run_id bigint, environment string, started_at timestamp_ntz, ended_at timestamp_ntz,"
    " last_n int"
)

# The schedule grows with time, not data volume. This limit covers over ten years of hourly runs.
MAX_RUNS = 100_000


@dataclass(frozen=True)
class Run:
    """A single job run. Timestamps are UTC; `ended_at` is None if it is running or interrupted."""

    run_id: int
    environment: str
    started_at: datetime
    ended_at: datetime | None = None
    last_n: int | None = None


def is_windowed(last_n: int | None) -> bool:
    """Return whether `last_n` limits a run to its last pages. None or <= 0 means all pages."""
    return last_n is not None and last_n > 0


def read_schedule(job_runs: DataFrame) -> list[Run]:
    """Collect the runs in the order they are applied: by start time, then by run ID."""
    rows = job_runs.select([field.name for field in fields(Run)]).take(MAX_RUNS + 1)
    if len(rows) > MAX_RUNS:
        raise ValueError(
            f"a schedule holds at most {MAX_RUNS} runs; select a period first"
        )
    return sorted(
        (Run(*row) for row in rows), key=lambda run: (run.started_at, run.run_id)
    )


def create_runs_df(spark: SparkSession, runs: Iterable[Run]) -> DataFrame:
    """Create a DataFrame of runs with exact size statistics for join planning."""
    return create_local_df(spark, map(astuple, runs), RUN_SCHEMA)


def filter_by_runs(df: DataFrame, runs: Iterable[Run]) -> DataFrame:
    """Filter `df` to the given runs with a predicate that is pushed down to the scan."""
    return df.where(df["run_id"].isin([run.run_id for run in runs]))


def join_runs(df: DataFrame, runs_df: DataFrame, on: str = "run_id") -> DataFrame:
    """Broadcast join a table with one row per run, whose size is bounded by `MAX_RUNS`.

    A shuffle join would be skewed: each run's rows, a large share of the data, would go to one task.
    """
    return df.join(runs_df.hint("broadcast"), on)
