"""The first two stages of a run: build the page manifest, then fetch and land the pages."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pagemirror.config import PAGE_KEY, PROJECTS, Layout
from pagemirror.errors import FetchError, IncompleteSnapshotError
from pagemirror.operators import paging
from pagemirror.operators.envelopes import parse_envelopes
from pagemirror.plans.freshness import Clock, to_naive_utc, utc_now
from pagemirror.runs import join_runs
from pagemirror.runtime.frames import create_local_df
from pagemirror.runtime.paths import RecoveryFolder
from pagemirror.runtime.scratch import materialise
from pagemirror.sources.fetch import MAX_TRIES, PageSource, fetch_pages, with_outcomes
from pagemirror.sources.landing import PageFiles
from pagemirror.sources.warehouse import Environment

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FetchReport:
    """Fetch success and failure counts. `failures` has each failed page with its `fetch_error`."""

    n_fetched: int
    n_failed: int
    failures: DataFrame

    def record_in(self, environment: Environment) -> None:
        if self.n_failed:
            environment.fetch_failures.append(self.failures)

    def require_all(self, item_label: str) -> None:
        if self.n_failed:
            total = self.n_fetched + self.n_failed
            raise FetchError(
                f"{self.n_failed} of {total} {item_label} could not be fetched"
            )


@dataclass(frozen=True)
class Manifest:
    """The pages to fetch, with their listing columns, and the fetch report for the page counts."""

    pages: DataFrame
    counts: FetchReport


def build_manifest(
    last_n_by_run: Mapping[int, int | None],
    listings_df: DataFrame,
    source: PageSource,
    layout: Layout = PROJECTS,
) -> Manifest:
    """Fetch page 1 of each listing for its page count, then list all pages or each run's last N.

    A listing whose first page is missing or invalid yields no pages and is reported as a failure.
    """
    runs_df = create_local_df(
        listings_df.sparkSession, last_n_by_run.items(), "run_id bigint, last_n int"
    )
    first_pages_df = paging.expand_listings_per_run(
        listings_df, list(last_n_by_run)
    ).withColumn("page_nr", F.lit(1))
    observation = Observation()
    outcomes_df = materialise(
        _observe_fetch_counts(
            fetch_pages(first_pages_df, source, layout).drop("body"), observation
        )
    )
    page_counts_df = outcomes_df.where("fetched").select(
        "run_id", *listings_df.columns, "page_count"
    )
    windows_df = paging.with_page_window(join_runs(page_counts_df, runs_df)).drop(
        "last_n"
    )
    return Manifest(
        paging.list_pages(windows_df),
        _build_fetch_report(outcomes_df, observation, "page counts"),
    )


def list_run_pages(
    environment: Environment,
    run_id: int,
    listings_df: DataFrame,
    source: PageSource,
    last_n: int | None = None,
) -> DataFrame:
    """Build and save a run's manifest for later stages. Raise if any page count is unavailable."""
    manifest = build_manifest({run_id: last_n}, listings_df, source, environment.layout)
    manifest.counts.record_in(environment)
    manifest.counts.require_all("page counts")
    manifest_table = environment.page_lists
    batch = f"{len(manifest_table.batches(run_id)):06d}"
    manifest_table.append(manifest.pages, batch)
    return manifest_table.read([run_id], batch)


def read_run_manifest(environment: Environment, run_id: int) -> DataFrame:
    """Read the run's latest saved manifest without calling the API."""
    batches = environment.page_lists.batches(run_id)
    if not batches:
        raise IncompleteSnapshotError(f"run {run_id} has not listed any pages")
    return environment.page_lists.read([run_id], batches[-1])


def land_pages(
    environment: Environment,
    run_id: int,
    pages_df: DataFrame,
    source: PageSource,
    clock: Clock = utc_now,
) -> FetchReport:
    """Fetch the pages in `pages_df` that the run hasn't landed yet, and land the valid ones.

    `pages_df` has one row per `listing_id` and `page_nr`, with its `host` and `url`. Failed pages
    are recorded in the environment's `fetch_failures` and don't block the others. A rerun fetches
    only the remaining pages, even if the previous call was interrupted mid-fetch.
    """
    recover_pages(environment, run_id, pages_df, clock)
    pending_df = _get_unlanded_pages(environment, run_id, pages_df)
    observation = Observation()
    with RecoveryFolder(environment.receipts(run_id)) as recovery_dir:
        attempts_df = source.tries(
            pending_df, MAX_TRIES, environment.layout, recovery_dir
        )
        fetched_df = _observe_fetch_counts(
            with_outcomes(pending_df, attempts_df), observation
        ).where("fetched")
        _append_to_landing(environment, fetched_df, F.col("tries"), clock)

    missing_df = _get_unlanded_pages(environment, run_id, pages_df)
    failed_attempts_df = attempts_df.join(
        missing_df.select(PAGE_KEY), PAGE_KEY, "left_semi"
    )
    report = _build_fetch_report(
        with_outcomes(missing_df, failed_attempts_df), observation, "pages"
    )
    report.record_in(environment)
    return report


def recover_pages(
    environment: Environment, run_id: int, pages_df: DataFrame, clock: Clock = utc_now
) -> None:
    """Land the valid pages in `pages_df` already downloaded by an interrupted fetch of this run."""
    recovery_root = environment.receipts(run_id)
    for interrupted_fetch in recovery_root.names():
        for attempt in (recovery_root / interrupted_fetch).names():
            page_files = PageFiles(recovery_root / interrupted_fetch / attempt)
            pending_df = _get_unlanded_pages(environment, run_id, pages_df)
            downloaded_df = page_files.read_listed(run_id, pending_df)
            valid_df = parse_envelopes(downloaded_df, environment.layout).where(
                F.isnull("shape_error")
            )
            _append_to_landing(
                environment,
                valid_df.join(pending_df, PAGE_KEY),
                F.lit(int(attempt)),
                clock,
            )


def _get_unlanded_pages(
    environment: Environment, run_id: int, pages_df: DataFrame
) -> DataFrame:
    run_pages_df = pages_df.withColumn("run_id", F.lit(run_id).cast("long"))
    return environment.landing.not_landed([run_id], run_pages_df)


def _append_to_landing(
    environment: Environment, pages_df: DataFrame, attempt: Column, clock: Clock
) -> None:
    now = F.lit(to_naive_utc(clock()).isoformat()).cast("timestamp_ntz")
    environment.landing.append(
        pages_df.withColumns({"landed_at": now, "attempt": attempt})
    )


def _observe_fetch_counts(
    outcomes_df: DataFrame, observation: Observation
) -> DataFrame:
    is_fetched = F.col("fetched")
    return outcomes_df.observe(
        observation,
        F.count_if(is_fetched).alias("n_fetched"),
        F.count_if(~is_fetched).alias("n_failed"),
    )


def _build_fetch_report(
    outcomes_df: DataFrame, observation: Observation, item_label: str
) -> FetchReport:
    """Build the report, logging one warning per run and error type with the first affected page."""
    failures_df = outcomes_df.where(~F.col("fetched")).select(*PAGE_KEY, "fetch_error")
    if observation.get["n_failed"]:
        failures_df = materialise(failures_df)
        error_summary_df = failures_df.groupBy("run_id", "fetch_error").agg(
            F.count("*"), F.min(F.struct("listing_id", "page_nr"))
        )
        for run_id, error, count, (listing_id, page_nr) in sorted(
            error_summary_df.collect()
        ):
            cause = f"'{error}', first page {page_nr} of listing {listing_id}"
            log.warning(
                "run %d: %d %s failed with %s", run_id, count, item_label, cause
            )
    return FetchReport(**observation.get, failures=failures_df)
