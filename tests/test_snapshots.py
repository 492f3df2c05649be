"""Tests for expected page ranges and run validation. Malformed pages are synthetic."""

from pyspark.sql import functions as F

from pagemirror.operators import paging
from pagemirror.runtime.frames import create_local_df
from tests.builders import (
    landed_page,
    build_landed_runs,
    build_single_page_runs,
    page,
    record,
    collect_sorted_rows,
    run,
)

WINDOW_SCHEMA = "run_id bigint, listing_id bigint, page_count int, last_n int"


def test_page_windows(spark):
    cases = {
        (3, None): [1, 2, 3],
        (3, 0): [1, 2, 3],
        (3, -(2**31)): [1, 2, 3],
        (5, 2): [4, 5],
        (2, 8): [1, 2],
        (None, 8): [1],
        (2**31 - 1, 1): [2**31 - 1],
        (0, None): [],
        (-(2**31), 8): [],
    }
    listings_df = create_local_df(
        spark,
        [(1, listing_id, *case) for listing_id, case in enumerate(cases)],
        WINDOW_SCHEMA,
    )
    pages_df = paging.list_pages(paging.with_page_window(listings_df))
    expected = [
        (listing_id, page_nr)
        for listing_id, pages in enumerate(cases.values())
        for page_nr in pages
    ]
    assert collect_sorted_rows(pages_df, "listing_id", "page_nr") == expected


def test_large_listing_expansion_is_distributed_across_partitions(spark, set_conf):
    set_conf("spark.sql.shuffle.partitions", 8)
    n_pages = 1_000_003
    listings_df = create_local_df(spark, [(1, 1, n_pages, None)], WINDOW_SCHEMA)
    pages_df = paging.list_pages(paging.with_page_window(listings_df))
    partition_stats = (
        pages_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("page_nr"))
        .collect()
    )
    assert sum(total for *_, total in partition_stats) == n_pages * (n_pages + 1) // 2
    assert max(count for _, count, _ in partition_stats) < n_pages / 3


def test_page_states(spark):
    pages = [
        landed_page(1, 1, "cut off"),
        landed_page(1, 2, page(record("a"), pages=3)),
        landed_page(1, 4, page(pages=4)),
        landed_page(1, 1, page(), listing_id=99),
        landed_page(7, 3, page()),
    ]
    inventory_df = build_landed_runs(spark, [run(1)], pages, n_listings=2).inventory()
    assert collect_sorted_rows(inventory_df.drop("run_id")) == [
        (1, 1, 3, "corrupt", None),
        (1, 2, 3, "ok", 1),
        (1, 3, 3, "missing", None),
        (1, 4, 3, "stray", 0),
        (2, 1, None, "missing", None),
    ]


def test_run_validation_statuses(spark):
    a = record("a")
    pages = [
        landed_page(1, 1, page(a, record("NA"))),
        landed_page(1, 2, page(a, None)),
        landed_page(2, 1, page(None, pages=2)),
        landed_page(3, 1, page()),
        landed_page(4, 1, page(a, a, None)),
        landed_page(5, 1, page(a, a)),
        landed_page(7, 9, page(a, pages=9)),
    ]
    runs = [*map(run, range(1, 7)), run(7, "dev", last_n=1)]
    assert collect_sorted_rows(
        build_landed_runs(spark, runs, pages).snapshots().verdicts()
    ) == [
        (1, "prod", 1, 1, 2, "accepted"),
        (2, "prod", 2, 1, 1, "incomplete"),
        (3, "prod", 3, 1, 0, "empty"),
        (4, "prod", 4, 1, 3, "null_id"),
        (5, "prod", 5, 1, 2, "duplicate_key"),
        (6, "prod", 6, 0, 0, "incomplete"),
        (7, "dev", 1, 1, 1, "accepted"),
    ]


def test_last_accepted_skips_all_later_rejected_runs(spark):
    landed_runs = build_single_page_runs(
        spark, [record("first")], [record("second")], [], [None], [], []
    )
    snapshot = landed_runs.last_accepted()
    assert snapshot.run.run_id == 2
    assert collect_sorted_rows(snapshot.rows, "project_id") == [("second",)]
    assert landed_runs.only(*landed_runs.runs[-2:]).last_accepted() is None
