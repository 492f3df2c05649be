"""Tests for multi-run jobs: replay, restore, change feed, history, quarantine and archiving."""

from dataclasses import replace

from pagemirror.plans.archive import archive_pages
from pagemirror.plans.history import extend_change_feed, rebuild_history
from pagemirror.plans.raw import restore_raw
from pagemirror.plans.rejects import quarantine
from pagemirror.plans.replay import replay
from pagemirror.reports.lineage import build_project_lineage
from tests.builders import (
    landed_page,
    leader,
    build_single_page_runs,
    raw_rows,
    record,
    collect_sorted_rows,
    run,
    table,
)

A = record("a")
A_EDITED = record("a", title="Edited")
B = record("b")


def test_replay_continues_after_failed_runs_and_reports_them(spark, warehouse, caplog):
    reports = replay(
        warehouse, build_single_page_runs(spark, [A], [B, B], [B, record("-")], [B])
    )
    assert [(r.outcome, r.raw_rows, r.base_rows, r.refreshed_at) for r in reports] == [
        ("success", 1, 1, run(1).ended_at),
        ("duplicate_key", 1, 1, run(1).ended_at),
        ("base_gate", 2, 1, run(1).ended_at),
        ("success", 1, 1, run(4).ended_at),
    ]
    assert "run 2 was not merged: its snapshot is 'duplicate_key'" in caplog.text
    assert (
        "run 3 left the base table as it was: key gate failed on project_id"
        in caplog.text
    )


def test_restore_skips_failed_runs_and_does_not_modify_live_table(spark, prod):
    prod.table("raw").replace(raw_rows(spark, B))
    landed_runs = build_single_page_runs(spark, [A], [], [B])
    assert restore_raw(prod, landed_runs, run(2).started_at) == run(1)
    assert collect_sorted_rows(prod.table("restored").read(), "project_id") == [("a",)]
    assert collect_sorted_rows(prod.table("raw").read(), "project_id") == [("b",)]
    assert restore_raw(prod, landed_runs, run(0).started_at) is None


def test_change_feed_is_incremental_and_idempotent(spark, prod):
    landed_runs = build_single_page_runs(
        spark, [A], [A_EDITED, B], [], [B], [B], [A, B]
    )
    extend_change_feed(prod, landed_runs.only(*landed_runs.runs[:2]))
    for _ in range(2):
        feed_df = extend_change_feed(prod, landed_runs).read()
        assert collect_sorted_rows(feed_df, "run_id", "project_key", "change_type") == [
            (1, "a|||", "insert"),
            (2, "a|||", "update"),
            (2, "b|||", "insert"),
            (4, "a|||", "delete"),
            (6, "a|||", "insert"),
        ]


def test_change_feed_does_not_require_pages_from_processed_runs(spark, prod):
    extend_change_feed(prod, build_single_page_runs(spark, [A, B], [A]))
    feed_table = extend_change_feed(
        prod, build_single_page_runs(spark, [], [], [A_EDITED, B])
    )
    changes = collect_sorted_rows(feed_table.read([3]), "project_key", "change_type")
    assert changes == [("a|||", "update"), ("b|||", "insert")]


def test_reinserted_or_reverted_record_starts_new_version(spark, prod):
    landed_runs = build_single_page_runs(spark, [A], [A], [A_EDITED], [A], [B], [A])
    versions_df = (
        rebuild_history(prod, landed_runs).read().where("project_key = 'a|||'")
    )
    start_times = {run_id: run(run_id).started_at for run_id in range(1, 7)}
    assert collect_sorted_rows(versions_df, "version_nr", "valid_from", "valid_to") == [
        (1, start_times[1], start_times[3]),
        (2, start_times[3], start_times[4]),
        (3, start_times[4], start_times[5]),
        (4, start_times[6], None),
    ]


def test_lineage_matches_on_id_and_title_unless_ambiguous(spark):
    landed_runs = build_single_page_runs(
        spark,
        [
            record("p", leader(2), title="Dikes"),
            record("x", leader(1)),
            record("x", leader(2)),
        ],
        [record("p", leader(1), title="Dikes"), record("x", leader(3))],
        [record("q", leader(1), title="Dikes")],
    )
    assert collect_sorted_rows(build_project_lineage(landed_runs)) == [
        ("p||1|", "p||1|", 3, False),
        ("p||2|", "p||1|", 3, False),
        ("q||1|", "p||1|", 3, True),
        *(
            (f"x||{leader_id}|", f"x||{leader_id}|", 1, False)
            for leader_id in (1, 2, 3)
        ),
    ]


def test_quarantine_returns_only_rejects_from_current_call(spark, warehouse):
    quarantine(warehouse, build_single_page_runs(spark, [B, B]))
    landed_runs = build_single_page_runs(
        spark, [B, B, B, A, A_EDITED, None, record("")], [A]
    )
    rejected_df = quarantine(warehouse, landed_runs)
    assert collect_sorted_rows(rejected_df, "record_nr", "reason", "n_copies") == [
        *((record_nr, "duplicate_identical", 3) for record_nr in (1, 2, 3)),
        *((record_nr, "duplicate_conflict", 2) for record_nr in (4, 5)),
        (6, "null_id", 2),
        (7, "placeholder_id", 2),
    ]


def test_archive_compacts_ended_runs_and_appends_only_missing_pages(spark, folder):
    runs = [run(1), replace(run(2), ended_at=None)]
    pages = [landed_page(run_id, i, "é" * i) for i in range(50) for run_id in (1, 2, 3)]
    archive_pages(folder, runs, table(spark, "landed_pages", pages[:60]))
    for _ in range(2):
        archived_df = archive_pages(
            folder, runs, table(spark, "landed_pages", pages)
        ).read()
        assert collect_sorted_rows(archived_df, "run_id", "body") == [
            (1, "é" * i) for i in range(50)
        ]
        assert len(archived_df.inputFiles()) == 2
