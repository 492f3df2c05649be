"""Base classes for streaming jobs with a dedicated directory and exactly-once writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagemirror.config import PROJECTS, Layout
from pagemirror.operators.records import is_record
from pagemirror.runs import Run
from pagemirror.runtime.frames import session_settings
from pagemirror.runtime.paths import StoragePath
from pagemirror.runtime.scratch import short_lived_scratch
from pagemirror.sources.export import Export

QUARANTINE_SCHEMA = "run_id bigint, listing_id bigint, page_nr int, record_nr int, reason string, record string"


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in one directory.

    On restart, Spark replays the unfinished micro-batch with the same ID and rows. The tables used
    by `write_batch` commit each batch ID once, so a restart neither loses nor duplicates input.
    """

    output_mode = "append"
    settings: Mapping[str, str] = {}

    def __init__(self, folder: StoragePath, layout: Layout = PROJECTS):
        self.folder = folder
        self.layout = layout

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `write_batch`."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream to the job's tables."""

    def start(self, stream_df: DataFrame, **trigger_options) -> StreamingQuery:
        """Start the query or resume from its checkpoint, using any given Spark trigger options."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", str(self.folder / "checkpoint"))
            .foreachBatch(short_lived_scratch()(self.write_batch))
        )
        with session_settings(stream_df.sparkSession, self.settings):
            return (
                writer.trigger(**trigger_options) if trigger_options else writer
            ).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()


class ScheduledJob(StreamJob):
    """A streaming job that looks up each page's run in `control`, rereading it for every batch.

    A run may be registered there after its first pages arrive. It stays pending until the next
    batch or `catch_up` call that finds it in `control`.
    """

    def __init__(self, folder: StoragePath, control: Export, layout: Layout = PROJECTS):
        super().__init__(folder, layout)
        self.control = control
        self._waiting = folder / "waiting"
        self._taken_up = folder / "taken_up"

    @abstractmethod
    def apply_batch(
        self, batch_df: DataFrame, batch_id: int, runs: list[Run]
    ) -> Iterable[int]:
        """Process the pages of `runs`. Buffer the remaining pages and return their run IDs."""

    @abstractmethod
    def take_up(self, runs: list[Run]) -> None:
        """Process all buffered data for `runs`. Implementations must be idempotent."""

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        _write_run_markers(
            self._waiting, self.apply_batch(batch_df, batch_id, self.control.runs())
        )
        self._take_up_waiting()

    def catch_up(self, stream_df: DataFrame) -> None:
        super().catch_up(stream_df)
        with short_lived_scratch():
            self._take_up_waiting()

    def _take_up_waiting(self) -> None:
        pending_ids = set(self._waiting.names()) - set(self._taken_up.names())
        if pending_ids and (
            ready_runs := [
                run for run in self.control.runs() if str(run.run_id) in pending_ids
            ]
        ):
            self.take_up(ready_runs)
            _write_run_markers(self._taken_up, (run.run_id for run in ready_runs))


def _write_run_markers(marker_dir: StoragePath, run_ids: Iterable[int]) -> None:
    for name in set(map(str, run_ids)) - set(marker_dir.names()):
        (marker_dir / name).write_text("")


def find_invalid_rows(keyed_df: DataFrame, layout: Layout) -> DataFrame:
    """Return invalid pages and records with a null ID, each with a quarantine `reason`."""
    is_missing_id = is_record() & F.col(layout.id_field).isNull()
    reason = F.coalesce("shape_error", F.when(is_missing_id, "no_id"))
    annotated_df = keyed_df.withColumns(
        {"reason": reason, "record": F.col(layout.text_column)}
    )
    return annotated_df.where(F.col("reason").isNotNull())
