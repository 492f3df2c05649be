"""Test that multi-run jobs scan each run's records only in the steps that need them.

All pages, including the malformed ones, are synthetic test data.
"""

import re
from dataclasses import astuple

import pytest

from pagemirror.plans.replay import replay
from pagemirror.runtime.parquet import MAX_OPEN_FILES
from tests.builders import (
    landed_page,
    build_landed_runs,
    build_single_page_runs,
    page,
    record,
    collect_sorted_rows,
    run,
)

A, B = record("a"), record("b")


def find_column_scans(column: str, plans: list[str]) -> list[str]:
    nodes = (node for plan in plans for node in plan.split("\n\n"))
    return [node for node in nodes if re.search(rf"ReadSchema: .*\b{column}:", node)]


def test_replayed_merge_prunes_partitions_by_run_id(spark, warehouse, written_plans):
    replay(warehouse, build_single_page_runs(spark, [A], [B]))
    scans = find_column_scans("project", find_column_scans("record_nr", written_plans))
    scanned_run_ids = {
        tuple(re.findall(r"PartitionFilters: .*run_id#\d+L = (\d+)", scan))
        for scan in scans
    }
    assert scanned_run_ids == {("1",), ("2",)}


@pytest.mark.parametrize("n_runs", [0, MAX_OPEN_FILES + 3])
def test_partitioned_index_matches_unpartitioned_for_any_run_count(spark, n_runs):
    pages = [
        landed_page(run_id, 1, page(record(run_id), None))
        for run_id in range(n_runs + 1)
    ]
    landed_runs = build_landed_runs(
        spark, [run(run_id) for run_id in range(n_runs)] * 2, pages
    )
    partitioned_df, unpartitioned_df = (
        landed_runs.snapshots(["project"], by_run=by_run).index
        for by_run in (True, False)
    )
    assert partitioned_df.schema == unpartitioned_df.schema
    assert collect_sorted_rows(partitioned_df) == collect_sorted_rows(unpartitioned_df)


def test_replay_handles_null_duplicate_empty_and_unexpected_rows(spark, warehouse):
    pages = [
        landed_page(1, 1, page(A)),
        landed_page(1, 2, page(A, record("stray"))),
        landed_page(2, 1, page(A, record(None), None)),
        *[landed_page(3, 1, page(B))] * 2,
        landed_page(4, 1, page(B, B)),
        landed_page(5, 1, page()),
        landed_page(6, 1, None),
        landed_page(8, 1, page(record("a", title="Dikes"), B)),
        landed_page(8, 1, page(record("foreign")), listing_id=9),
        landed_page(None, 1, page(record("no run"))),
    ]
    reports = replay(
        warehouse,
        build_landed_runs(spark, [run(run_id) for run_id in range(1, 9)], pages),
    )
    assert [
        (r.outcome, *astuple(r.merge), r.raw_rows, r.base_rows) for r in reports
    ] == [
        ("success", 1, 0, 0, 1, 1),
        ("null_id", 0, 0, 0, 1, 1),
        ("incomplete", 0, 0, 0, 1, 1),
        ("duplicate_key", 0, 0, 0, 1, 1),
        ("empty", 0, 0, 0, 1, 1),
        ("incomplete", 0, 0, 0, 1, 1),
        ("incomplete", 0, 0, 0, 1, 1),
        ("success", 1, 1, 0, 2, 2),
    ]
    assert [r.refreshed_at for r in reports] == [run(1).ended_at] * 7 + [
        run(8).ended_at
    ]
