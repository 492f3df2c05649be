"""Compute each run's expected pages and reconcile them with the landed pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemirror.config import LISTING_KEY, PAGE_KEY
from pagemirror.operators.narrowing import prefilter_by_keys
from pagemirror.operators.skew import salted_join
from pagemirror.runs import join_runs
from pagemirror.runtime.frames import get_shuffle_partitions
from pagemirror.runtime.scratch import materialise

PAGES_PER_BLOCK = 10_000


def expand_listings_per_run(listings: DataFrame, run_ids: list[int]) -> DataFrame:
    """Return one row per listing and run, since every run should cover all listings."""
    return listings.withColumn(
        "run_id", F.explode(F.lit(run_ids).cast("array<bigint>"))
    )


def with_page_window(listings: DataFrame) -> DataFrame:
    """Add `first_page` and `last_page` to rows with a `page_count` and a `last_n`.

    The window spans pages 1 to `page_count`, or the last `last_n` pages if `last_n` is positive.
    It is empty for a count of zero or less, and contains only page 1 if the count is unknown.
    """
    last_n = F.col("last_n")
    last_page = F.greatest(F.coalesce("page_count", F.lit(1)), F.lit(0))
    offset = F.when(last_n > 0, F.greatest(last_page - last_n, F.lit(0))).otherwise(0)
    return listings.withColumns({"first_page": offset + 1, "last_page": last_page})


def window_size() -> Column:
    return (F.col("last_page") - F.col("first_page") + 1).cast("long")


def list_pages(windows: DataFrame) -> DataFrame:
    """Explode each window into one row per `page_nr`.

    Windows are split into blocks and repartitioned first, so that a very large listing is not
    exploded by a single task.
    """
    first_page = F.col("first_page")
    last_page = F.col("last_page")
    block_start = F.col("block_start")
    blocks = (
        windows.where(first_page <= last_page)
        .withColumn(
            "block_start",
            F.explode(F.sequence(first_page, last_page, F.lit(PAGES_PER_BLOCK))),
        )
        .repartition(
            get_shuffle_partitions(windows.sparkSession), *LISTING_KEY, "block_start"
        )
    )
    block_end = block_start + F.least(
        last_page - block_start, F.lit(PAGES_PER_BLOCK - 1)
    )
    pages = blocks.withColumn("page_nr", F.explode(F.sequence(block_start, block_end)))
    return pages.drop("first_page", "last_page", "block_start")


def first_reported_page_count() -> Column:
    """Aggregate page headers to the `page_count` of the lowest-numbered valid page."""
    return F.min_by(
        "page_count", F.when(F.col("page_count").isNotNull(), F.col("page_nr"))
    )


def get_landed_windows(
    headers: DataFrame, runs: DataFrame, listings: DataFrame | None = None
) -> DataFrame:
    """Return the page window per known run and landed listing, limited to `listings` if given.

    `headers` has one row per landed page, with its reported `page_count` (null for invalid pages).
    """
    page_counts = headers.groupBy(LISTING_KEY).agg(
        first_reported_page_count().alias("page_count")
    )
    if listings is not None:
        page_counts = page_counts.join(listings, "listing_id", "left_semi")
    return with_page_window(
        join_runs(page_counts, runs.select("run_id", "last_n"))
    ).drop("last_n")


def classify_pages(headers: DataFrame, windows: DataFrame) -> DataFrame:
    """Join each landed page to its listing's window and add `page_state`.

    Pages inside the window are 'ok' or 'corrupt', and pages outside it are 'stray'. Pages from
    unknown runs or listings are 'foreign'.
    """
    pages = headers.withColumnRenamed("page_count", "stated_count")
    state = (
        F.when(F.col("first_page").isNull(), "foreign")
        .when(
            ~F.col("page_nr").between(F.col("first_page"), F.col("last_page")), "stray"
        )
        .when(F.col("stated_count").isNull(), "corrupt")
        .otherwise("ok")
    )
    joined = salted_join(pages, windows, LISTING_KEY, spread_by=["page_nr"], how="left")
    return joined.withColumn("page_state", state).drop("stated_count")


def expected_pages(windows: DataFrame, run_listings: DataFrame) -> DataFrame:
    """Return the pages in the window of each of `run_listings`, or page 1 if it has no window."""
    listing_windows = run_listings.select(LISTING_KEY).join(
        windows, LISTING_KEY, "left"
    )
    return list_pages(listing_windows.fillna(1, ["first_page", "last_page"]))


def build_page_inventory(
    headers: DataFrame, windows: DataFrame, expected: DataFrame
) -> DataFrame:
    """Return landed pages of known runs and listings, plus `expected` pages that are 'missing'."""
    unmatched = expected.join(headers, PAGE_KEY, "left_anti")
    missing = unmatched.withColumn("page_state", F.lit("missing"))
    landed = classify_pages(headers, windows).where(F.col("page_state") != "foreign")
    pages = landed.unionByName(missing, allowMissingColumns=True)
    return pages.select(*PAGE_KEY, "page_count", "page_state", "n_records")


def compute_listing_progress(
    classified_pages: DataFrame, *aggregates: Column
) -> DataFrame:
    """Count the pages of each run and listing by state, without enumerating missing pages."""
    state = F.col("page_state")
    n_ok = F.count_if(state == "ok")
    n_corrupt = F.count_if(state == "corrupt")
    return (
        classified_pages.where(state != "foreign")
        .groupBy(*LISTING_KEY, "page_count")
        .agg(
            n_ok.alias("n_ok"),
            n_corrupt.alias("n_corrupt"),
            (F.max(window_size()) - n_ok - n_corrupt).alias("n_missing"),
            F.count_if(state == "stray").alias("n_stray"),
            *aggregates,
        )
    )


def compute_affected_listing_progress(
    headers: DataFrame,
    affected_listings: DataFrame,
    runs: DataFrame,
    *aggregates: Column,
) -> DataFrame:
    """Compute progress for `affected_listings`, pre-filtering headers to reduce the shuffle."""
    headers = materialise(prefilter_by_keys(headers, affected_listings, LISTING_KEY))
    return compute_listing_progress(
        classify_pages(headers, get_landed_windows(headers, runs)), *aggregates
    )


def is_listing_complete() -> Column:
    """Return whether a `compute_listing_progress` row has no missing or corrupt pages."""
    return (F.col("n_missing") == 0) & (F.col("n_corrupt") == 0)


def compute_run_coverage(
    classified_pages: DataFrame, runs: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return each run's 'ok' page count (`n_pages`) and whether every listing `is_complete`."""
    per_run = (
        compute_listing_progress(classified_pages)
        .groupBy("run_id")
        .agg(
            F.sum("n_ok").alias("n_pages"),
            F.count_if(is_listing_complete()).alias("n_whole"),
        )
    )
    is_complete = F.col("n_whole") == listings.select(F.count("*")).scalar()
    all_runs = runs.select("run_id").join(per_run, "run_id", "left").fillna(0)
    return all_runs.select("run_id", "n_pages", is_complete.alias("is_complete"))


def find_page_count_drift(headers: DataFrame) -> DataFrame:
    """Return the runs and listings whose valid pages report inconsistent page counts.

    Drift means the listing changed during pagination, so records may be missing or duplicated.
    """
    page_count = F.col("page_count")
    valid_pages = headers.where(page_count.isNotNull()).select(*PAGE_KEY, "page_count")
    drifted_listings = (
        valid_pages.groupBy(LISTING_KEY)
        .agg(
            first_reported_page_count().alias("first_count"),
            F.min(page_count).alias("min_count"),
            F.max(page_count).alias("max_count"),
        )
        .where(F.col("min_count") < F.col("max_count"))
    )
    return (
        salted_join(valid_pages, drifted_listings, LISTING_KEY, spread_by=["page_nr"])
        .where(page_count != F.col("first_count"))
        .groupBy(drifted_listings.columns)
        .agg(
            F.count("*").alias("n_drift_pages"),
            F.min("page_nr").alias("first_drift_page"),
        )
    )
