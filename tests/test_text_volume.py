"""Page bodies dominate data volume, so they are well compressed and rarely sorted or shuffled.

All pages are synthetic.
"""

import re
import time
from contextlib import ExitStack
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pagemirror.operators import narrowing
from pagemirror.operators.envelopes import validate_responses, get_first_valid_responses
from pagemirror.plans.landing import build_manifest, land_pages
from pagemirror.runtime.frames import session_settings
from pagemirror.runtime.parquet import MAX_OPEN_FILES
from pagemirror.sources.export import Export
from pagemirror.sources.fetch import ReplaySource
from pagemirror.sources.tables import RunTable
from pagemirror.streaming.arrivals import replay_as_stream
from pagemirror.streaming.job import StreamJob
from pagemirror.streaming.snapshots import SnapshotMergeStream
from tests.builders import (
    landed_page,
    listing,
    page,
    record,
    response,
    collect_sorted_rows,
    run,
    table,
    write_export,
)


def find_body_shuffles(plans: list[str]) -> list[str]:
    exchanges = [
        node for plan in plans for node in plan.split("\n\n") if ") Exchange" in node
    ]
    return [node for node in exchanges if re.search(r"\bbody#", node)]


def read_compression_codecs(folder) -> set[str]:
    footers = (pq.read_metadata(path) for path in Path(str(folder)).rglob("*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def collect_replayed_batches(
    folder, df, order_by: list[str], n_batches: int
) -> list[list[tuple]]:
    batches = []

    class BatchRecorder(StreamJob):
        def write_batch(self, batch_df, batch_id):
            batches.append(collect_sorted_rows(batch_df))

    BatchRecorder(folder).catch_up(replay_as_stream(df, order_by, n_batches))
    return batches


def test_replay_orders_pages_without_shuffling_bodies(spark, folder, written_plans):
    pages = [
        landed_page(1, page_nr, page(record(page_nr)), minute=-page_nr)
        for page_nr in range(90)
    ]
    pages_df = table(spark, "landed_pages", pages).select(
        "landed_at", "page_nr", "body"
    )
    batches = collect_replayed_batches(folder, pages_df, ["landed_at", "page_nr"], 3)
    assert len(batches) == 3 and sum(batches, []) == collect_sorted_rows(pages_df)
    assert written_plans and not find_body_shuffles(written_plans)


@pytest.mark.parametrize("n_rows", [0, 1, 600])
def test_replay_preserves_order_with_skewed_batches_nulls_and_duplicates(
    spark, folder, n_rows
):
    time_expr = "CASE WHEN id >= 500 THEN id WHEN id >= 20 THEN 7 END AS time"
    df = spark.range(n_rows, numPartitions=7).selectExpr(time_expr)
    assert sum(
        collect_replayed_batches(folder, df, ["time"], 4), []
    ) == collect_sorted_rows(df)


def test_snapshot_stream_compresses_index_and_raw_tables(spark, warehouse, tmp_path):
    tables = {
        "job_runs": [vars(run(1))],
        "listings": [listing(1)],
        "landed_pages": [landed_page(1, 1, page(record("a")))],
    }
    export = Export(spark, write_export(tmp_path / "export", **tables))
    job = SnapshotMergeStream(warehouse, export)
    job.catch_up(export.stream("landed_pages"))
    assert (
        read_compression_codecs(job.folder / "index")
        == read_compression_codecs(job.raw_table("prod").folder)
        == {"ZSTD"}
    )


def test_append_uses_concurrent_writers_instead_of_sorting_by_run(spark, folder):
    root = Path(str(folder))
    schema = "run_id bigint, body string"

    def emit_pages_then_count_open_files(_):
        for _ in range(20):
            yield pa.record_batch({"run_id": [2, 1] * 50, "body": ["x" * 1000] * 100})
        deadline = time.monotonic() + 20
        while (
            n_open := len(list(root.rglob("*.parquet")))
        ) < 2 and time.monotonic() < deadline:
            time.sleep(0.05)
        yield pa.record_batch({"run_id": [3], "body": [f"{n_open} files were open"]})

    run_table = RunTable(folder, schema)
    run_table.append(
        spark.range(1, numPartitions=1).mapInArrow(
            emit_pages_then_count_open_files, schema
        )
    )
    assert collect_sorted_rows(run_table.read([3]), "body") == [("2 files were open",)]
    assert collect_sorted_rows(run_table.read().groupBy("run_id").count()) == [
        (1, 1000),
        (2, 1000),
        (3, 1),
    ]


def test_append_handles_more_runs_than_max_open_files(spark, folder):
    df = spark.range(200, numPartitions=1).selectExpr(
        f"id % {MAX_OPEN_FILES + 3} run_id", "id"
    )
    run_table = RunTable(folder, "run_id bigint, id bigint")
    run_table.append(df)
    assert collect_sorted_rows(run_table.read()) == collect_sorted_rows(df)


def test_session_setting_persists_until_last_overlapping_context_exits(spark):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    with ExitStack() as first_stack, ExitStack() as second_stack:
        first_stack.enter_context(session_settings(spark, {conf_key: "5"}))
        second_stack.enter_context(session_settings(spark, {conf_key: "5"}))
        first_stack.close()
        assert spark.conf.get(conf_key, None) == "5"
    assert spark.conf.get(conf_key, None) is None


def test_manifest_does_not_shuffle_bodies_and_landed_pages_are_compressed(
    spark, prod, written_plans
):
    bodies = {page_nr: page(record(page_nr), pages=2) for page_nr in (1, 2)}
    responses = [response(1, page_nr, body) for page_nr, body in bodies.items()]
    source = ReplaySource(table(spark, "api_responses", responses))
    manifest = build_manifest({1: None}, table(spark, "listings", [listing(1)]), source)
    assert written_plans and not find_body_shuffles(written_plans)

    prod.landing.adopt(table(spark, "landed_pages", [landed_page(1, 1, "stored")]))
    land_pages(prod, 1, manifest.pages, source)
    assert collect_sorted_rows(prod.landing.read(), "page_nr", "body") == [
        (1, "stored"),
        (2, bodies[2]),
    ]
    assert read_compression_codecs(prod.landing.folder) == {"ZSTD"}


def test_deduplication_shuffles_only_pages_with_multiple_valid_responses(spark):
    responses_df = spark.range(6, numPartitions=6).selectExpr(
        "1L AS run_id",
        "1L AS listing_id",
        "int(least(id, 3)) AS page_nr",
        "int(id) AS attempt",
        "timestamp_seconds(-id) AS logged_at",
        "if(id = 5, 503, 200) AS http_status",
        "'api.example' AS host",
        f"'{page()}' AS body",
    )
    first_valid_df = get_first_valid_responses(validate_responses(responses_df))
    result_df = first_valid_df.withColumn(
        "has_moved", F.spark_partition_id() != F.col("attempt")
    )
    expected = [(0, 0, False), (1, 1, False), (2, 2, False), (3, 4, True)]
    assert collect_sorted_rows(result_df, "page_nr", "attempt", "has_moved") == expected


def test_deduplication_keeps_first_response_per_page_when_filter_is_saturated(
    spark, monkeypatch
):
    monkeypatch.setattr(narrowing, "FILTER_WORDS", 1)
    responses = [response(1, page_nr, page()) for page_nr in range(300)]
    responses += [
        response(1, page_nr, page(), attempt=2) for page_nr in range(0, 300, 3)
    ]
    first_valid_df = get_first_valid_responses(
        validate_responses(table(spark, "api_responses", responses))
    )
    assert collect_sorted_rows(first_valid_df, "page_nr", "attempt") == [
        (page_nr, 1) for page_nr in range(300)
    ]
