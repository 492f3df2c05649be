"""Long-term storage for the pages of runs that have ended."""

from pyspark.sql import DataFrame

from pagemirror.config import PAGE_KEY
from pagemirror.runs import Run, filter_by_runs
from pagemirror.runtime.paths import StoragePath
from pagemirror.sources.tables import RunTable

ARCHIVE_SCHEMA = (
    "run_id bigint, listing_id bigint, page_nr int, host string, landed_at timestamp_ntz,"
    " body string"
)


def archive_pages(
    archive_path: StoragePath, runs: list[Run], pages_df: DataFrame
) -> RunTable:
    """Copy the pages of ended runs, byte for byte, into compacted files partitioned by run.

    Only unarchived pages are appended, so the job is safe to rerun after an interruption or to
    pick up late-arriving pages. The source pages are not modified.
    """
    archive = RunTable(archive_path, ARCHIVE_SCHEMA, compression="zstd")
    ended_runs = [run for run in runs if run.ended_at is not None]
    archived_keys_df = archive.read(run.run_id for run in ended_runs).select(PAGE_KEY)
    new_pages_df = filter_by_runs(pages_df, ended_runs).join(
        archived_keys_df, PAGE_KEY, "left_anti"
    )
    # Rebalancing coalesces a small run into one file and splits a large run into evenly sized files.
    archive.append(
        new_pages_df.hint("rebalance", "run_id").sortWithinPartitions(PAGE_KEY)
    )
    return archive
