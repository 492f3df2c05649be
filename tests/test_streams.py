"""Streaming jobs produce the same tables regardless of batch boundaries and restarts.

All pages are synthetic and all crashes are simulated.
"""

from contextlib import ExitStack
from datetime import timedelta
from pathlib import Path
from random import Random
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pagemirror import PROJECTS
from pagemirror.queries.sql import build_expected_sql
from pagemirror.runtime.scratch import materialise
from pagemirror.sources.export import SCHEMAS, Export
from pagemirror.streaming.arrivals import replay_as_stream
from pagemirror.streaming.job import StreamJob
from pagemirror.streaming.landing import LandingStream
from pagemirror.streaming.monitors import (
    DuplicateKeyMonitor,
    FetchErrorMonitor,
    ProgressMonitor,
)
from pagemirror.streaming.records import RawUpsertStream, TypedRecordStream
from pagemirror.streaming.snapshots import SnapshotMergeStream
from tests import builders
from tests.builders import (
    START,
    landed_page,
    page,
    record,
    response,
    collect_sorted_rows,
    run,
    write_export,
)
from tests.comparing import assert_matches_sql


class Inbox:
    """Input directory for a streaming job. Each delivery restarts the job from its checkpoint."""

    def __init__(self, job: StreamJob, base_dir: Path, table: str):
        self.job = job
        self.folder = base_dir / "inbox"
        self.table = table
        self.folder.mkdir()

    def deliver(self, *rows: dict, crash: bool = False) -> None:
        """Write the rows to a new input file and restart the job.

        With `crash`, the job first fails after writing its tables but before committing its
        checkpoint, so the batch is replayed.
        """
        file_name = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(builders.arrow_table(self.table, rows), self.folder / file_name)
        if crash:
            write_batch = self.job.write_batch

            def write_batch_then_fail(batch_df, batch_id):
                write_batch(batch_df, batch_id)
                raise RuntimeError("made-up crash")

            with mock.patch.object(self.job, "write_batch", write_batch_then_fail):
                with pytest.raises(StreamingQueryException, match="made-up crash"):
                    self.restart()
        self.restart()

    def deliver_export(self, data_dir: str, order_by: tuple[str, ...] = ()) -> None:
        """Deliver the export's rows in three batches, simulating a crash in the second.

        Rows are sorted by `order_by`, with ties in seeded random order.
        """
        rows = pq.read_table(f"{data_dir}/{self.table}.parquet").to_pylist()
        Random(0).shuffle(rows)
        rows.sort(key=lambda row: [row[column] for column in order_by])
        batch_size = len(rows) // 3
        self.deliver(*rows[:batch_size])
        self.deliver(*rows[batch_size:-batch_size], crash=True)
        self.deliver(*rows[-batch_size:])

    def restart(self) -> None:
        reader = self.job.folder.spark.readStream.schema(SCHEMAS[self.table])
        self.job.catch_up(reader.parquet(str(self.folder)))


def test_landing(prod, tmp_path, awkward_export):
    job = LandingStream(prod)
    Inbox(job, tmp_path, "api_responses").deliver_export(
        awkward_export, ("logged_at", "attempt")
    )
    key_columns = "run_id, listing_id, page_nr, attempt"
    landed_df = job.landing.read().select(key_columns.split(", "))
    first_valid_sql = (
        f"SELECT {key_columns} FROM ({build_expected_sql('stream_land_pages')})"
    )
    assert_matches_sql(landed_df, awkward_export, first_valid_sql)
    quarantined_df = job.set_aside.read().select(*landed_df.columns, "fetch_error")
    failed_sql = f"SELECT {key_columns}, fetch_error FROM ({build_expected_sql('requests')}) WHERE fetch_error > ''"
    assert_matches_sql(quarantined_df, awkward_export, failed_sql)


def test_fetch_errors(folder, tmp_path, awkward_export, set_conf):
    set_conf("spark.sql.session.timeZone", "Asia/Kathmandu")
    job = FetchErrorMonitor(folder)
    Inbox(job, tmp_path, "api_responses").deliver_export(awkward_export)
    assert_matches_sql(
        job.table.read(), awkward_export, build_expected_sql("stream_fetch_errors")
    )


def test_typed_records(folder, tmp_path, awkward_export):
    job = TypedRecordStream(folder)
    Inbox(job, tmp_path, "landed_pages").deliver_export(awkward_export)
    assert_matches_sql(
        job.table.read(), awkward_export, build_expected_sql("stream_typed_records")
    )


def test_raw_upsert(spark, folder, tmp_path, awkward_export):
    job = RawUpsertStream(folder, Export(spark, awkward_export), "prod")
    Inbox(job, tmp_path, "landed_pages").deliver_export(awkward_export)
    latest_df = job.table.read().select(*PROJECTS.raw_columns, "run_id")
    assert_matches_sql(
        latest_df, awkward_export, build_expected_sql("stream_raw_upsert")
    )


def test_duplicate_keys(folder, tmp_path, awkward_export):
    job = DuplicateKeyMonitor(folder)
    Inbox(job, tmp_path, "landed_pages").deliver_export(awkward_export)
    assert_matches_sql(
        job.alerts.read(), awkward_export, build_expected_sql("stream_duplicate_keys")
    )


def test_progress(spark, folder, tmp_path, awkward_export):
    job = ProgressMonitor(folder, Export(spark, awkward_export))
    Inbox(job, tmp_path, "landed_pages").deliver_export(awkward_export)
    assert_matches_sql(
        job.progress(), awkward_export, build_expected_sql("stream_run_progress")
    )


def test_invalid_pages_and_records_without_an_id_are_quarantined(folder, tmp_path):
    job = TypedRecordStream(folder)
    pages = [landed_page(1, 1, "{"), landed_page(1, 2, page(record("a"), record("NA")))]
    Inbox(job, tmp_path, "landed_pages").deliver(*pages, landed_page(1, 3, page()))
    assert collect_sorted_rows(job.table.read(), "project_id") == [("a",)]
    assert collect_sorted_rows(
        job.set_aside.read(), "page_nr", "record_nr", "reason", "record"
    ) == [
        (1, None, "invalid_json", None),
        (2, 2, "no_id", '{"project_id":"NA"}'),
    ]


def test_duplicate_key_alert_fires_on_second_occurrence_within_a_run(folder, tmp_path):
    job = DuplicateKeyMonitor(folder)
    inbox = Inbox(job, tmp_path, "landed_pages")
    inbox.deliver(
        *(landed_page(run_id, 1, page(record("a")), minute=9) for run_id in (1, 2))
    )
    assert job.alerts.read().isEmpty()
    inbox.deliver(landed_page(1, 2, page(record("a", title="Other")), minute=5))
    assert collect_sorted_rows(job.alerts.read()) == [
        (1, "a|||", 2, 2, START + timedelta(minutes=9))
    ]


def test_late_data_is_counted_and_state_is_stored_in_rocksdb(spark, folder, tmp_path):
    provider_conf_key = "spark.sql.streaming.stateStore.providerClass"
    job = FetchErrorMonitor(folder)
    inbox = Inbox(job, tmp_path, "api_responses")
    inbox.deliver(response(1, 1, page()), response(1, 2, page(), minute=10**6))
    inbox.deliver(response(1, 3, None))
    assert collect_sorted_rows(job.table.read(), "n_requests", "n_failed") == [
        (1, 0),
        (2, 1),
    ]
    assert list(Path(str(folder)).rglob("*.changelog"))
    assert "RocksDB" not in spark.conf.get(provider_conf_key)


@pytest.mark.parametrize(
    "more_pages", [False, True], ids=["at a restart", "in the next batch"]
)
@pytest.mark.parametrize("kind", ["upsert", "progress", "merge"])
def test_run_registered_after_its_pages_is_processed(
    spark, warehouse, tmp_path, kind, more_pages
):
    def register_runs(*run_ids: int) -> str:
        runs = [vars(run(run_id)) for run_id in run_ids]
        return write_export(
            tmp_path / "control", job_runs=runs, listings=[builders.listing(1)]
        )

    control_export = Export(spark, register_runs(1))
    upsert_job = RawUpsertStream(warehouse.root, control_export, "prod")
    monitor = ProgressMonitor(warehouse.root, control_export)
    merge_job = SnapshotMergeStream(warehouse, control_export)
    job = {"upsert": upsert_job, "progress": monitor, "merge": merge_job}[kind]
    inbox = Inbox(job, tmp_path, "landed_pages")
    inbox.deliver(
        *(
            landed_page(run_id, 1, page(record("both"), record(run_id)))
            for run_id in (1, 2)
        )
    )
    register_runs(1, 2)
    if more_pages:
        inbox.deliver(landed_page(3, 1, page(record(3))), crash=True)
    else:
        inbox.restart()

    if kind == "upsert":
        latest_rows = collect_sorted_rows(
            upsert_job.table.read(), "project_id", "run_id"
        )
        assert latest_rows == [("1", 1), ("2", 2), ("both", 2)]
    elif kind == "progress":
        assert collect_sorted_rows(monitor.progress()) == [
            (run_id, 1, 1, 1, 0, 0, 0, START) for run_id in (1, 2)
        ]
    else:
        assert collect_sorted_rows(
            merge_job.raw_table("prod").read(), "project_id"
        ) == [("2",), ("both",)]


@pytest.mark.parametrize("kind", ["duplicates", "progress", "merge"])
def test_batch_materialises_only_affected_rows(spark, warehouse, tmp_path, kind):
    listings = [builders.listing(i) for i in range(200)]
    control_dir = write_export(
        tmp_path / "control", job_runs=[vars(run(1))], listings=listings
    )
    job = {
        "duplicates": DuplicateKeyMonitor(warehouse.root),
        "progress": ProgressMonitor(warehouse.root, Export(spark, control_dir)),
        "merge": SnapshotMergeStream(warehouse, Export(spark, control_dir)),
    }[kind]
    inbox = Inbox(job, tmp_path, "landed_pages")
    inbox.deliver(*(landed_page(1, 1, page(record(i), pages=2), i) for i in range(200)))

    # The filtered run history is materialised before any shuffle, so count its rows there.
    materialised_counts = []

    def count_and_materialise(df):
        materialised_counts.append(df.count())
        return materialise(df)

    with ExitStack() as patches:
        for module in ("streaming.monitors", "operators.paging", "operators.snapshots"):
            patches.enter_context(
                mock.patch(f"pagemirror.{module}.materialise", count_and_materialise)
            )
        inbox.deliver(landed_page(1, 2, page(record(7), pages=2), listing_id=7))
    assert materialised_counts == [2]


def test_complete_runs_are_merged_and_rolled_back_if_later_incomplete(
    spark, warehouse, tmp_path
):
    runs = [vars(run(run_id, last_n=2)) for run_id in (1, 2)]
    control_dir = write_export(
        tmp_path / "control", job_runs=runs, listings=[builders.listing(1)]
    )
    job = SnapshotMergeStream(warehouse, Export(spark, control_dir))
    inbox = Inbox(job, tmp_path, "landed_pages")

    def deliver_and_read(
        run_id: int, *page_nrs: int, page_count: int = 3, crash: bool = False
    ) -> tuple:
        bodies = {
            page_nr: page(record(f"{run_id}.{page_nr}"), pages=page_count)
            for page_nr in page_nrs
        }
        inbox.deliver(
            *(landed_page(run_id, *item) for item in bodies.items()), crash=crash
        )
        raw_df = job.raw_table("prod").read_or_empty(PROJECTS.raw_schema)
        return job.merged_run_id("prod"), [
            project_id for (project_id,) in collect_sorted_rows(raw_df, "project_id")
        ]

    assert deliver_and_read(2, 2) == (None, [])
    assert deliver_and_read(2, 3, crash=True) == (2, ["2.2", "2.3"])
    # The earlier run completes late, and doesn't replace the later one.
    assert deliver_and_read(1, 2, 3) == (2, ["2.2", "2.3"])
    # Page 1 reports a higher page count, so each run becomes incomplete again.
    assert deliver_and_read(2, 1, page_count=4) == (1, ["1.2", "1.3"])
    assert deliver_and_read(1, 1, page_count=4) == (None, [])


def test_export_partitioned_by_run_can_be_streamed(spark, folder):
    pages = [landed_page(run_id, 1, page(record("a"))) for run_id in (1, 2)]
    export = Export(spark, str(folder / "export"))
    writer = builders.table(spark, "landed_pages", pages).write.partitionBy("run_id")
    writer.parquet(str(export.path("landed_pages")))
    job = TypedRecordStream(folder / "job")
    job.catch_up(export.stream("landed_pages"))
    assert collect_sorted_rows(job.table.read(), "run_id") == [(1,), (2,)]


def test_table_is_replayed_in_order(spark, folder):
    batches = []

    class BatchRecorder(StreamJob):
        def write_batch(self, batch_df, batch_id):
            batches.append(sorted(row.time for row in batch_df.collect()))

    unordered_df = spark.range(1000).selectExpr("id * 37 % 1000 AS time")
    BatchRecorder(folder).catch_up(
        replay_as_stream(unordered_df, ["time"], n_batches=4)
    )
    assert len(batches) == 4
    assert [time for batch in batches for time in batch] == list(range(1000))
