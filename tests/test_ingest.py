"""Tests for the ingestion job and its stages: their output, and table state after a failure.

All pages, valid or malformed, are synthetic test data.
"""

import json
from dataclasses import replace
from datetime import UTC, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark import TaskContext

from pagemirror import ColumnSpec, Envelope, Layout
from pagemirror.errors import (
    EmptySnapshotError,
    FetchError,
    IncompleteSnapshotError,
    KeyValidationError,
)
from pagemirror.operators.fields import base_rows
from pagemirror.plans.base import BaseRefresh, patch_base, rebuild_base, refresh_base
from pagemirror.plans.freshness import FRESHNESS_PROPERTY, get_last_refresh
from pagemirror.plans.ingest import ingest
from pagemirror.plans.raw import MergeCounts, merge_snapshot, plan_merge, refresh_raw
from pagemirror.runtime.frames import create_local_df
from pagemirror.sources.fetch import ReplaySource
from tests.builders import (
    START,
    landed_page,
    listing,
    page,
    raw_rows,
    record,
    response,
    collect_sorted_rows,
    table,
)


def run_job(environment, run_id, bodies: dict[int, str], **options):
    """Ingest one listing from the given page bodies, with the clock `run_id` days after `START`."""
    spark = environment.folder.spark
    responses = [response(run_id, page_nr, body) for page_nr, body in bodies.items()]
    source = ReplaySource(table(spark, "api_responses", responses))
    listings_df = table(spark, "listings", [listing(1)])
    run_time = START + timedelta(days=run_id)
    return ingest(
        environment, run_id, listings_df, source, clock=lambda: run_time, **options
    )


def read_project_ids(environment, layer) -> list[str]:
    return [
        project_id
        for (project_id,) in collect_sorted_rows(
            environment.table(layer).read(), "project_id"
        )
    ]


@pytest.fixture
def loaded(spark, prod):
    """Return an environment whose tables contain one project, refreshed at `START`."""
    prod.table("raw").replace(raw_rows(spark, record("old")))
    refresh_base(prod, clock=lambda: START)
    return prod


def test_failed_run_keeps_landed_pages_and_resumes(loaded, caplog):
    with pytest.raises(FetchError, match="1 of 2 pages"):
        run_job(loaded, 1, {1: page(record("a"), pages=2)})
    assert "failed with 'network', first page 2 of listing 1" in caplog.text
    assert "stopped at the landing stage" in caplog.text
    assert collect_sorted_rows(loaded.fetch_failures.read()) == [(1, 1, 2, "network")]
    assert read_project_ids(loaded, "raw") == ["old"]

    bodies = {
        1: page(record("changed"), pages=2),
        2: page(record("b", award_amount="?"), pages=2),
    }
    report = run_job(loaded, 1, bodies)
    assert (report.n_landed, report.merge) == (
        1,
        MergeCounts(n_inserted=2, n_deleted=1),
    )
    assert (report.base.n_rows, report.base.cast_failures) == (2, {"award_amount": 1})
    assert "award_amount: 1 values" in caplog.text
    assert read_project_ids(loaded, "base") == ["a", "b"]
    assert get_last_refresh(loaded.table("base")) == START + timedelta(days=1)

    rerun_report = run_job(loaded, 1, bodies)
    assert (rerun_report.n_landed, rerun_report.merge) == (0, MergeCounts())
    assert loaded.landing.read().count() == 2


@pytest.mark.parametrize(
    "body, error, raw_ids",
    [
        (page(record("a"), pages="1"), FetchError, ["old"]),
        (page(), EmptySnapshotError, ["old"]),
        (page(record("a"), record("a")), KeyValidationError, ["old"]),
        (page(record("NA")), KeyValidationError, ["NA"]),
    ],
    ids=["no page count", "no records", "raw gate", "base gate"],
)
def test_stage_failure_skips_downstream_stages(loaded, body, error, raw_ids):
    with pytest.raises(error):
        run_job(loaded, 1, {1: body})
    assert read_project_ids(loaded, "raw") == raw_ids
    assert read_project_ids(loaded, "base") == ["old"]
    assert get_last_refresh(loaded.table("base")) == START


def test_empty_source_clears_tables_with_allow_empty(loaded):
    run_job(loaded, 1, {1: page(pages=0)}, allow_empty=True)
    assert read_project_ids(loaded, "raw") == read_project_ids(loaded, "base") == []


def test_partial_run_requires_explicit_delete_absent(loaded):
    bodies = {page_nr: page(record(f"on {page_nr}"), pages=2) for page_nr in (1, 2)}
    with pytest.raises(ValueError, match="delete_absent"):
        run_job(loaded, 1, bodies, last_n=1)
    run_job(loaded, 1, bodies, last_n=1, delete_absent=False)
    assert collect_sorted_rows(loaded.landing.read(), "page_nr") == [(2,)]
    assert read_project_ids(loaded, "base") == ["old", "on 2"]


def test_first_run_creates_only_target_environment(warehouse):
    dev = warehouse.environment("dev")
    run_job(dev, 1, {1: page(record("a"))})
    assert read_project_ids(dev, "base") == ["a"]
    assert warehouse.root.names() == ["dev"]


def test_raw_stage_reads_exactly_the_expected_pages(spark, prod, caplog):
    bodies = {
        1: page(record("a"), pages=2),
        2: page(record("b"), pages=3),
        3: page(record("a")),
    }
    pages = [
        landed_page(1, page_nr, body)
        for page_nr, body in {**bodies, 4: "cut off"}.items()
    ]
    prod.landing.adopt(
        table(spark, "landed_pages", [*pages, landed_page(2, 5, page())])
    )

    def create_expected_pages_df(*page_nrs):
        return create_local_df(
            spark,
            [(1, page_nr) for page_nr in page_nrs],
            "listing_id bigint, page_nr int",
        )

    with pytest.raises(IncompleteSnapshotError, match="2 missing and 1 corrupt"):
        refresh_raw(prod, 1, create_expected_pages_df(1, 4, 5, 6))
    assert not prod.table("raw").exists()
    refresh_raw(prod, 1, create_expected_pages_df(1, 2))
    assert read_project_ids(prod, "raw") == ["a", "b"]
    assert "the page count of 1 listings changed" in caplog.text


def test_refresh_timestamp_is_stored_as_utc_string(loaded):
    noon_in_athens = datetime(2030, 5, 1, 12, tzinfo=timezone(timedelta(hours=3)))
    refresh_base(loaded, target_layer="curated", clock=lambda: noon_in_athens)
    timestamp = loaded.table("curated").properties()[FRESHNESS_PROPERTY]
    assert timestamp == "2030-05-01T09:00:00.000000+00:00"
    assert (
        get_last_refresh(loaded.table("curated")).replace(tzinfo=UTC) == noon_in_athens
    )


def test_patch_matches_full_rebuild_and_is_idempotent(spark, loaded):
    base_table = loaded.table("base")
    snapshot_df = raw_rows(
        spark, record("old", title="Renamed"), record("new", award_amount="7")
    )
    changes_df = plan_merge(loaded.table("raw").read(), snapshot_df).changes
    for _ in range(2):
        patch_base(base_table, changes_df, snapshot_df)
        assert collect_sorted_rows(base_table.read()) == collect_sorted_rows(
            base_rows(snapshot_df)
        )
    assert get_last_refresh(base_table) != START


def test_patch_is_not_published_when_key_validation_fails(spark, loaded):
    snapshot_df = raw_rows(spark, record("n/a"))
    changes_df = plan_merge(loaded.table("raw").read(), snapshot_df).changes
    with pytest.raises(KeyValidationError):
        patch_base(loaded.table("base"), changes_df, snapshot_df)
    assert read_project_ids(loaded, "base") == ["old"]
    assert get_last_refresh(loaded.table("base")) == START


def test_task_retries_do_not_affect_rows_or_counts(spark, loaded):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    source_df = raw_rows(spark, *(record(i, award_amount="?") for i in range(30)))
    flaky_df = source_df.mapInArrow(fail_first_attempt, source_df.schema)
    merge_result = merge_snapshot(loaded.table("raw"), 1, flaky_df)
    assert merge_result.counts == MergeCounts(n_inserted=30, n_deleted=1)
    assert collect_sorted_rows(loaded.table("raw").read()) == collect_sorted_rows(
        source_df
    )
    assert rebuild_base(loaded.table("base"), flaky_df) == BaseRefresh(
        30, {"award_amount": 30}
    )
    assert collect_sorted_rows(loaded.table("base").read()) == collect_sorted_rows(
        base_rows(source_df)
    )


def test_ingest_supports_custom_layout(spark, warehouse):
    books_layout = Layout(
        table="books",
        envelope=Envelope(records="items", meta="paging", page_count="total"),
        text_column="book",
        key_column="book_key",
        id_field="isbn",
        fields=(
            ColumnSpec("$.price.net", "price", "decimal(9, 2)"),
            ColumnSpec("$.authors", "authors", "array<struct<name: string>>"),
        ),
    )
    shop_env = replace(warehouse, layout=books_layout).environment("shop")
    item = {"isbn": "1", "price": {"net": 9.5}, "authors": [{"name": "A"}]}
    run_job(shop_env, 1, {1: json.dumps({"items": [item], "paging": {"total": 1}})})
    assert collect_sorted_rows(shop_env.table("base").read()) == [
        ("1", "1", Decimal("9.50"), [("A",)])
    ]
