"""Streaming monitors for run health: host failure rates, duplicate keys and ingestion progress."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagemirror.config import LISTING_KEY, PAGE_KEY, PROJECTS, REQUEST_KEY, Layout
from pagemirror.operators import paging
from pagemirror.operators.envelopes import validate_responses, parse_envelopes
from pagemirror.operators.narrowing import prefilter_by_keys
from pagemirror.operators.records import extract_keyed_records
from pagemirror.runs import Run, create_runs_df
from pagemirror.runtime.paths import StoragePath
from pagemirror.runtime.scratch import materialise
from pagemirror.sources.export import Export
from pagemirror.sources.tables import RunTable, UpsertTable
from pagemirror.streaming.job import ScheduledJob, StreamJob


class FetchErrorMonitor(StreamJob):
    """Tracks each host's failure rate per request-time window. Late rows update earlier windows.

    There is no watermark, so late rows always count and every request key stays in the state store.
    That state outgrows the heap, so the job uses RocksDB regardless of the session configuration.
    """

    output_mode = "update"
    settings = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }

    def __init__(
        self, folder: StoragePath, layout: Layout = PROJECTS, window: str = "5 minutes"
    ):
        super().__init__(folder, layout)
        self.table = UpsertTable(
            folder / "windows",
            "host string, window_start timestamp_ntz, n_requests bigint, n_failed bigint,"
            " failure_rate double",
            key=["host", "window_start"],
        )
        self._window = window

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Windowing needs absolute timestamps. Log times are UTC regardless of session time zone.
        epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        event_time = F.timestamp_micros(
            F.timestamp_diff("MICROSECOND", epoch, "requested_at")
        )
        requests_df = validate_responses(stream_df, self.layout).select(
            *REQUEST_KEY, "host", "fetch_error", event_time.alias("sent")
        )
        return (
            requests_df.dropDuplicates([*REQUEST_KEY, "sent"])
            .groupBy("host", F.window("sent", self._window))
            .agg(
                F.count("*").alias("n_requests"),
                F.count("fetch_error").alias("n_failed"),
            )
            .withColumn("start_second", F.unix_seconds("window.start"))
            .withColumn(
                "window_start", F.timestamp_add("SECOND", "start_second", epoch)
            )
            .withColumn("failure_rate", F.col("n_failed") / F.col("n_requests"))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.table.upsert(batch_df, batch_id):
            # A replayed batch must still be evaluated so Spark commits state for the next batch.
            batch_df.write.format("noop").mode("append").save()


class DuplicateKeyMonitor(StreamJob):
    """Raises an alert in the batch containing a key's first duplicate and keeps its counts updated.

    Duplicates may arrive days apart, and a catch-all key may have any number of versions. Key
    history is therefore stored in a narrow table partitioned by run instead of in per-key state.
    Each batch reads only the affected runs and shuffles only rows that match its own keys.
    """

    def __init__(self, folder: StoragePath, layout: Layout = PROJECTS):
        super().__init__(folder, layout)
        self._key = ["run_id", layout.key_column]
        key_schema = f"run_id bigint, {layout.key_column} string"
        self._seen = RunTable(
            folder / "seen", f"{key_schema}, row_hash string, landed_at timestamp_ntz"
        )
        self.alerts = UpsertTable(
            folder / "alerts",
            f"{key_schema}, n_copies bigint, n_versions bigint, repeated_at timestamp_ntz",
            self._key,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        records_df = extract_keyed_records(
            stream_df.select("run_id", "landed_at", "body"), self.layout
        )
        valid_df = records_df.dropna(subset=self.layout.id_field)
        return valid_df.select(*self._key, "row_hash", "landed_at")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        run_ids = self._seen.append(batch_df, batch_id)
        batch_keys_df = self._seen.read(run_ids, batch_id).select(self._key)
        history_df = materialise(
            prefilter_by_keys(self._seen.read(run_ids), batch_keys_df, self._key)
        )
        duplicates_df = (
            history_df.groupBy(self._key)
            .agg(
                F.count("*").alias("n_copies"),
                F.count_distinct("row_hash").alias("n_versions"),
            )
            .where(F.col("n_copies") > 1)
        )
        # Each task keeps only the two earliest rows per key before the shuffle.
        row_number = F.row_number().over(
            Window.partitionBy(self._key).orderBy("landed_at")
        )
        ranked_df = history_df.withColumns(
            {"copy_nr": row_number, "repeated_at": F.col("landed_at")}
        )
        first_duplicates_df = ranked_df.where(F.col("copy_nr") == 2)
        self.alerts.upsert(duplicates_df.join(first_duplicates_df, self._key), batch_id)


class ProgressMonitor(ScheduledJob):
    """Tracks page counts by state and the completion time for each run and listing.

    A later page can change the expected page count, and with it the state of all earlier pages.
    Each batch therefore appends its page headers to a table and recomputes the affected listings.
    """

    def __init__(self, folder: StoragePath, control: Export, layout: Layout = PROJECTS):
        super().__init__(folder, control, layout)
        self._headers = RunTable(
            folder / "headers",
            "run_id bigint, listing_id bigint, page_nr int, page_count int,"
            " landed_at timestamp_ntz",
        )
        self.table = UpsertTable(
            folder / "progress",
            "run_id bigint, listing_id bigint, page_count int, n_ok bigint, n_corrupt bigint,"
            " n_missing bigint, n_stray bigint, completed_at timestamp_ntz",
            LISTING_KEY,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_envelopes(stream_df, self.layout).select(
            *PAGE_KEY, "page_count", "landed_at"
        )

    def progress(self) -> DataFrame:
        """Return progress for the listings currently registered in `control`."""
        progress_df = self.table.read().join(
            self.control.read("listings"), "listing_id", "left_semi"
        )
        return progress_df.select(*LISTING_KEY, *progress_df.drop(*LISTING_KEY).columns)

    def apply_batch(
        self, batch_df: DataFrame, batch_id: int, runs: list[Run]
    ) -> set[int]:
        run_ids = self._headers.append(batch_df, batch_id)
        self._update([run for run in runs if run.run_id in run_ids], batch_id)
        return set(run_ids) - {run.run_id for run in runs}

    def take_up(self, runs: list[Run]) -> None:
        self._update(runs)

    def _update(self, runs: list[Run], batch_id: int | None = None) -> None:
        """Recompute progress for the listings of `runs`, optionally only those in one batch."""
        run_ids = [run.run_id for run in runs]
        progress_df = paging.compute_affected_listing_progress(
            self._headers.read(run_ids),
            self._headers.read(run_ids, batch_id),
            create_runs_df(self.folder.spark, runs),
            F.max(F.when(F.col("page_state") == "ok", F.col("landed_at"))).alias(
                "last_ok"
            ),
        )
        completed_at = F.when(paging.is_listing_complete(), F.col("last_ok"))
        self.table.upsert(
            progress_df.withColumn("completed_at", completed_at), batch_id
        )
