"""Tables updated incrementally from landed pages, without waiting for runs to complete."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemirror.config import PAGE_KEY, PROJECTS, RECORD_KEY, Layout
from pagemirror.operators.fields import cast_fields, cleanse
from pagemirror.operators.records import extract_keyed_records
from pagemirror.runs import Run, join_runs, filter_by_runs, create_runs_df
from pagemirror.runtime.frames import cached, get_latest_per_key
from pagemirror.runtime.paths import StoragePath
from pagemirror.sources.export import Export
from pagemirror.sources.landing import PAGE_SCHEMA
from pagemirror.sources.tables import RunTable, UpsertTable
from pagemirror.streaming.job import (
    QUARANTINE_SCHEMA,
    ScheduledJob,
    StreamJob,
    find_invalid_rows,
)

_POSITION_SCHEMA = "run_id bigint, listing_id bigint, page_nr int, record_nr int"


class TypedRecordStream(StreamJob):
    """Cleanses and casts incoming records, then appends them to a table that retains all runs."""

    def __init__(self, folder: StoragePath, layout: Layout = PROJECTS):
        super().__init__(folder, layout)
        self.table = RunTable(
            folder / "typed", f"{_POSITION_SCHEMA}, {layout.base_schema}"
        )
        self.set_aside = RunTable(folder / "set_aside", QUARANTINE_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        layout = self.layout
        keyed_df = extract_keyed_records(
            stream_df.select(*PAGE_KEY, "body"), layout, layout.fields, keep_empty=True
        )
        typed_df = cast_fields(cleanse(keyed_df, layout.base_columns), layout.fields)
        quarantine_text = F.when(
            F.col(layout.id_field).isNull(), F.col(layout.text_column)
        )
        return typed_df.select(
            *RECORD_KEY,
            *layout.base_columns,
            "shape_error",
            quarantine_text.alias(layout.text_column),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as records_df:
            self.table.append(records_df.dropna(subset=self.layout.id_field), batch_id)
            self.set_aside.append(find_invalid_rows(records_df, self.layout), batch_id)


class RawUpsertStream(ScheduledJob):
    """Upserts the latest record per key from one environment's pages. Never deletes records.

    Records are ordered by run start time and position within the run, not by arrival time, so a
    late page from an older run can't overwrite newer data.
    """

    PRECEDENCE = ("started_at", *RECORD_KEY)

    def __init__(
        self,
        folder: StoragePath,
        control: Export,
        environment: str,
        layout: Layout = PROJECTS,
    ):
        super().__init__(folder, control, layout)
        schema = f"{layout.raw_schema}, started_at timestamp_ntz, {_POSITION_SCHEMA}"
        self.table = UpsertTable(
            folder / "raw", schema, [layout.key_column], self.PRECEDENCE
        )
        self.set_aside = RunTable(folder / "set_aside", QUARANTINE_SCHEMA)
        self._held_back = RunTable(folder / "held_back", PAGE_SCHEMA)
        self._environment = environment

    def apply_batch(
        self, batch_df: DataFrame, batch_id: int, runs: list[Run]
    ) -> list[int]:
        is_registered = F.col("run_id").isin([run.run_id for run in runs])
        self._held_back.append(batch_df.where(~is_registered), batch_id)
        # A replayed batch may see runs that were registered after it buffered their pages.
        buffered_run_ids = self._held_back.run_ids(batch_id)
        self._upsert(
            batch_df,
            [run for run in runs if run.run_id not in buffered_run_ids],
            batch_id,
        )
        return buffered_run_ids

    def take_up(self, runs: list[Run]) -> None:
        self._upsert(self._held_back.read(run.run_id for run in runs), runs)

    def _upsert(
        self, pages_df: DataFrame, runs: list[Run], batch_id: int | None = None
    ) -> None:
        layout, runs = self.layout, [
            run for run in runs if run.environment == self._environment
        ]
        keyed_df = extract_keyed_records(
            filter_by_runs(pages_df, runs), layout, keep_empty=True
        )
        with cached(
            keyed_df.select(*layout.raw_columns, *RECORD_KEY, "shape_error")
        ) as records_df:
            valid_df = records_df.dropna(subset=layout.id_field)
            joined_df = join_runs(valid_df, create_runs_df(self.folder.spark, runs))
            updates_df = joined_df.select(*layout.raw_columns, *self.PRECEDENCE)
            latest_df = get_latest_per_key(
                updates_df, [layout.key_column], self.PRECEDENCE
            )
            self.table.upsert(latest_df, batch_id)
            batch_name = "held_back" if batch_id is None else batch_id
            self.set_aside.append(find_invalid_rows(records_df, layout), batch_name)
