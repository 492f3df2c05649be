"""The scheduled ingestion job, from the source API to the typed base table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pagemirror.errors import IngestError
from pagemirror.plans.base import BaseRefresh, refresh_base
from pagemirror.plans.freshness import Clock, utc_now
from pagemirror.plans.landing import land_pages, list_run_pages
from pagemirror.plans.raw import MergeCounts, refresh_raw
from pagemirror.runs import is_windowed
from pagemirror.runtime.scratch import short_lived_scratch
from pagemirror.sources.fetch import PageSource
from pagemirror.sources.warehouse import Environment

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    n_landed: int
    merge: MergeCounts
    base: BaseRefresh


@short_lived_scratch()
def ingest(
    environment: Environment,
    run_id: int,
    listings: DataFrame,
    source: PageSource,
    last_n: int | None = None,
    delete_absent: bool | None = None,
    allow_empty: bool = False,
    clock: Clock = utc_now,
) -> IngestReport:
    """List, fetch and land a run's pages, merge them into the raw table and rebuild the base table.

    A failing stage is logged and raises an `IngestError`; its table is left unchanged and later
    stages are skipped. To resume, rerun with the same `run_id`: pages that have already landed
    are kept and not fetched again.

    A full run deletes keys that are no longer in the source. A run limited to the `last_n` pages
    of each listing lacks most keys, so the caller must set `delete_absent` explicitly.
    """
    if delete_absent is None and is_windowed(last_n):
        raise ValueError(
            "last_n gives a partial snapshot: set delete_absent to True or False"
        )
    stage = "listing"
    try:
        manifest_df = list_run_pages(environment, run_id, listings, source, last_n)

        stage = "landing"
        fetch_report = land_pages(environment, run_id, manifest_df, source, clock)
        fetch_report.require_all("pages")

        stage = "raw"
        merge_plan = refresh_raw(
            environment,
            run_id,
            manifest_df,
            delete_absent=delete_absent is not False,
            allow_empty=allow_empty,
        )

        stage = "base"
        return IngestReport(
            fetch_report.n_fetched,
            merge_plan.counts,
            refresh_base(environment, clock=clock),
        )
    except IngestError as error:
        log.error(
            "%s run %d stopped at the %s stage: %s",
            environment.name,
            run_id,
            stage,
            error,
        )
        raise
