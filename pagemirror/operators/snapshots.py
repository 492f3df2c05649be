"""Build snapshots from landed runs and validate that they are safe to merge.

A merge deletes keys that are absent from its snapshot, so a run is accepted only if it has every
expected page of every listing, is non-empty, and passes key validation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagemirror.config import (
    LISTING_KEY,
    PAGE_KEY,
    PROJECTS,
    RECORD_KEY,
    ColumnSpec,
    Layout,
)
from pagemirror.operators import paging
from pagemirror.operators.envelopes import parse_envelopes
from pagemirror.operators.fields import cleanse_and_cast
from pagemirror.operators.gates import key_counts
from pagemirror.operators.records import (
    is_page_header,
    is_record,
    extract_keyed_records,
)
from pagemirror.runs import Run, filter_by_runs, create_runs_df
from pagemirror.runtime.scratch import materialise, materialise_by

HEADER_COLUMNS = [*PAGE_KEY, "page_count", "n_records"]


def extract_page_headers(pages_df: DataFrame, layout: Layout = PROJECTS) -> DataFrame:
    """Extract and materialize the page headers so that the bodies are parsed only once."""
    return materialise(parse_envelopes(pages_df, layout).select(HEADER_COLUMNS))


def index_pages(
    pages_df: DataFrame,
    layout: Layout = PROJECTS,
    keep: Sequence[Column | str] = (),
    fields: Sequence[ColumnSpec] = (),
) -> DataFrame:
    """Parse the pages once into an index with all the columns needed downstream.

    The index has one row per record and one per page with no records. Each row holds only the page
    header, the record's hash and identity columns, `keep`, and the typed values of `fields`.
    """
    keyed_df = extract_keyed_records(
        pages_df.select(*PAGE_KEY, "body"), layout, fields, keep_empty=True
    )
    return cleanse_and_cast(keyed_df, fields).select(
        *RECORD_KEY,
        "page_count",
        "n_records",
        "row_hash",
        *layout.identity_columns,
        *keep,
        *(spec.alias for spec in fields),
    )


@dataclass(frozen=True)
class Snapshots:
    """Snapshots for a set of runs, backed by a materialized page `index` (see `index_pages`)."""

    runs: list[Run]
    listings: DataFrame
    index: DataFrame
    layout: Layout = PROJECTS

    @cached_property
    def _runs(self) -> DataFrame:
        return create_runs_df(self.index.sparkSession, self.runs)

    @cached_property
    def _pages(self) -> DataFrame:
        headers_df = self.index.where(is_page_header()).select(HEADER_COLUMNS)
        windows_df = paging.get_landed_windows(headers_df, self._runs, self.listings)
        return materialise(paging.classify_pages(headers_df, windows_df))

    @cached_property
    def records(self) -> DataFrame:
        """Records from the expected, valid pages of all snapshots.

        Other pages rarely contain records, and their keys are materialized separately. If Spark
        can broadcast those keys, the anti join excludes the pages without shuffling the records.
        """
        is_excluded = (F.col("page_state") != "ok") & (F.col("n_records") > 0)
        excluded_pages_df = materialise(self._pages.where(is_excluded).select(PAGE_KEY))
        return self.index.where(is_record()).join(
            excluded_pages_df, PAGE_KEY, "left_anti"
        )

    def of(self, *runs: Run) -> DataFrame:
        return filter_by_runs(self.records, runs)

    def whole_listings(self) -> DataFrame:
        """Return the (run, listing) pairs whose expected pages are all present and valid."""
        progress_df = paging.compute_listing_progress(self._pages)
        return progress_df.where(paging.is_listing_complete()).select(LISTING_KEY)

    def coverage(self) -> DataFrame:
        """Return page coverage per run from headers only (see `compute_run_coverage`)."""
        return paging.compute_run_coverage(self._pages, self._runs, self.listings)

    def key_counts(self) -> DataFrame:
        """Return `n_rows`, `null_ids`, and the key's `null_count` and `duplicate_count` per run."""
        id_field = self.layout.id_field
        counts_df = key_counts(
            self.records, [self.layout.key_column], [id_field], by=["run_id"]
        )
        counts_df = counts_df.withColumnRenamed(f"null_{id_field}", "null_ids")
        return self._runs.join(counts_df, "run_id", "left").fillna(
            0, counts_df.columns[1:]
        )

    def verdicts(self) -> DataFrame:
        """Return one row per run, with `verdict` set to 'accepted' or the first failed check."""
        verdict = (
            F.when(~F.col("is_complete"), "incomplete")
            .when(F.col("n_rows") == 0, "empty")
            .when(F.col("null_ids") > 0, "null_id")
            .when(F.col("duplicate_count") > 0, "duplicate_key")
            .otherwise("accepted")
        )
        run_window = Window.partitionBy("environment").orderBy("started_at", "run_id")
        return (
            self.key_counts()
            .join(self.coverage(), "run_id", "left")
            .select(
                "run_id",
                "environment",
                F.row_number().over(run_window).alias("run_nr"),
                "n_pages",
                F.col("n_rows").alias("n_records"),
                verdict.alias("verdict"),
            )
        )

    @cached_property
    def verdict_of(self) -> dict[int, str]:
        """Mapping of run id to verdict."""
        return dict(self.verdicts().select("run_id", "verdict").collect())

    @property
    def accepted(self) -> list[Run]:
        return [run for run in self.runs if self.verdict_of[run.run_id] == "accepted"]


@dataclass(frozen=True)
class Snapshot:
    """An accepted run and its records, in the raw table's schema."""

    run: Run
    rows: DataFrame


@dataclass(frozen=True)
class LandedRuns:
    """An ordered list of runs with their expected listings and landed pages."""

    runs: list[Run]
    listings: DataFrame
    pages: DataFrame
    layout: Layout = PROJECTS

    def where(self, predicate: Callable[[Run], bool]) -> LandedRuns:
        return replace(self, runs=[run for run in self.runs if predicate(run)])

    def of(self, environment: str) -> LandedRuns:
        return self.where(lambda run: run.environment == environment)

    def only(self, *runs: Run) -> LandedRuns:
        return replace(self, runs=list(runs))

    def expected_pages(self) -> DataFrame:
        """Return each run's expected pages, based on the page counts in its landed pages.

        A valid first page determines the listing's count; other pages are parsed only as a fallback.
        """
        pages_df = filter_by_runs(self.pages, self.runs)
        is_first_page = F.col("page_nr") <= 1
        first_headers_df = extract_page_headers(
            pages_df.where(is_first_page), self.layout
        )
        fallback_pages_df = pages_df.where(~is_first_page).join(
            first_headers_df.dropna(), LISTING_KEY, "left_anti"
        )
        headers_df = first_headers_df.union(
            parse_envelopes(fallback_pages_df, self.layout).select(HEADER_COLUMNS)
        )
        return self._expected(paging.get_landed_windows(headers_df, self._runs))

    def inventory(self) -> DataFrame:
        """Classify every expected or landed page as 'ok', 'corrupt', 'missing' or 'stray'."""
        headers_df = extract_page_headers(
            filter_by_runs(self.pages, self.runs), self.layout
        )
        windows_df = paging.get_landed_windows(headers_df, self._runs, self.listings)
        return paging.build_page_inventory(
            headers_df, windows_df, self._expected(windows_df)
        )

    @property
    def _runs(self) -> DataFrame:
        return create_runs_df(self.pages.sparkSession, self.runs)

    def _expected(self, windows_df: DataFrame) -> DataFrame:
        run_listings_df = paging.expand_listings_per_run(
            self.listings, [run.run_id for run in self.runs]
        )
        return paging.expected_pages(windows_df, run_listings_df)

    def snapshots(
        self,
        keep: Sequence[Column | str] = (),
        fields: Sequence[ColumnSpec] = (),
        by_run: bool = False,
    ) -> Snapshots:
        """Parse these runs' pages once and materialize the output of `index_pages`.

        `by_run` partitions the files by run, for callers that read one run at a time.
        """
        index_df = index_pages(
            filter_by_runs(self.pages, self.runs), self.layout, keep, fields
        )
        run_ids = [run.run_id for run in self.runs]
        materialized_df = (
            materialise_by(index_df, "run_id", run_ids)
            if by_run
            else materialise(index_df)
        )
        return Snapshots(self.runs, self.listings, materialized_df, self.layout)

    def last_accepted(self, with_text: bool = True) -> Snapshot | None:
        """Return the latest accepted snapshot, if any. The text column is null unless `with_text`.

        Runs are searched newest first in batches that double in size, so older runs rarely need
        parsing. The first batch has two runs because the newest is often still landing.
        """
        text_column = self.layout.text_column
        text_expr = (
            F.col(text_column)
            if with_text
            else F.lit(None).cast("string").alias(text_column)
        )
        remaining_runs, batch_size = self.runs, 2
        while remaining_runs:
            remaining_runs, batch = (
                remaining_runs[:-batch_size],
                remaining_runs[-batch_size:],
            )
            snapshots = self.only(*batch).snapshots(keep=[text_expr])
            if snapshots.accepted:
                run = snapshots.accepted[-1]
                return Snapshot(run, snapshots.of(run).select(self.layout.raw_columns))
            batch_size *= 2
        return None
