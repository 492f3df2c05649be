"""Storage for landed pages, either as a Parquet table or as one JSON file per page."""

from collections.abc import Iterator, Mapping
from functools import cached_property
from typing import Protocol

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemirror.config import PAGE_KEY
from pagemirror.runtime.frames import get_shuffle_partitions
from pagemirror.runtime.paths import StoragePath, unique_name
from pagemirror.runtime.scratch import materialise
from pagemirror.sources.tables import RunTable

PAGE_SCHEMA = "run_id bigint, listing_id bigint, page_nr int, body string"
LANDING_SCHEMA = f"{PAGE_SCHEMA}, host string, landed_at timestamp_ntz, attempt int"

_PAGES_PER_BATCH = 64


class PageStore(Protocol):
    def read_listed(self, run_id: int, pages: DataFrame) -> DataFrame:
        """Read a run's stored pages that match `pages` on `listing_id` and `page_nr`."""


class LandingFolder(RunTable):
    """Append-only table of fetched pages, many per file. Keeps the first copy of each page."""

    def __init__(self, path: StoragePath):
        super().__init__(path, LANDING_SCHEMA)

    def adopt(self, pages: DataFrame) -> None:
        """Import externally landed pages, once per run, with a null `attempt`."""
        self.append(
            pages.withColumn("attempt", F.lit(None).cast("int")), batch="adopted"
        )

    def not_landed(self, run_ids: list[int], pages: DataFrame) -> DataFrame:
        """Return the `pages` not yet stored, without reading bodies. All must belong to `run_ids`."""
        return pages.join(self.read(run_ids).select(PAGE_KEY), PAGE_KEY, "left_anti")

    def read_listed(self, run_id: int, pages: DataFrame) -> DataFrame:
        # Unlisted pages are rare, so an anti join against them avoids shuffling the bodies.
        stored_pages = self.read([run_id])
        unlisted_keys = stored_pages.select(PAGE_KEY).join(
            pages, ["listing_id", "page_nr"], "left_anti"
        )
        return stored_pages.join(materialise(unlisted_keys), PAGE_KEY, "left_anti")


class PageFiles:
    """Page store using the downloaders' file layout: `<run_id>/<listing_id>/page<page_nr>.json`.

    Spark's file readers would first list every file on the driver. To scale to any number of files,
    this store takes the page list as input and each task opens the files for its own partition.
    """

    def __init__(self, path: StoragePath):
        # Convert Hadoop's `file:` and `s3a://` schemes to the forms Arrow expects.
        self._root = path.qualified().removeprefix("file:").replace("s3a://", "s3://")

    def write(self, pages: DataFrame) -> int:
        """Write the pages that are not already stored and return the number written."""
        counts = _repartition_and_deduplicate(
            pages.select(*PAGE_KEY, "body")
        ).mapInArrow(self._write_all, "n bigint")
        return counts.agg(F.sum("n")).first()[0] or 0

    def read_listed(self, run_id: int, pages: DataFrame) -> DataFrame:
        page_keys = pages.withColumn("run_id", F.lit(run_id).cast("long")).select(
            PAGE_KEY
        )
        return _repartition_and_deduplicate(page_keys).mapInArrow(
            self._read_all, PAGE_SCHEMA
        )

    def put(self, page: Mapping[str, object], body: str) -> bool:
        """Write one page atomically, or return False if it already exists. Runs on executors."""
        fs, path = self._locate(page)
        if fs.get_file_info(path).is_file:
            return False
        parent_dir = path.rpartition("/")[0]
        temp_path = f"{parent_dir}/_{unique_name()}"
        fs.create_dir(parent_dir)
        with fs.open_output_stream(temp_path) as stream:
            stream.write(body.encode())
        fs.move(temp_path, path)
        return True

    def get(self, page: Mapping[str, object]) -> str | None:
        """Return a page's body, or None if it is missing or not valid UTF-8. Runs on executors."""
        fs, path = self._locate(page)
        try:
            with fs.open_input_stream(path) as stream:
                return stream.read().decode()
        except (FileNotFoundError, UnicodeDecodeError):
            return None

    @cached_property
    def _file_system(self) -> tuple[arrow_fs.FileSystem, str]:
        return arrow_fs.FileSystem.from_uri(self._root)

    def _locate(self, page: Mapping[str, object]) -> tuple[arrow_fs.FileSystem, str]:
        fs, base_dir = self._file_system
        return (
            fs,
            f"{base_dir}/{page['run_id']}/{page['listing_id']}/page{page['page_nr']}.json",
        )

    def _write_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (
            page for batch in iter_small_batches(batches) for page in batch.to_pylist()
        )
        yield pa.record_batch(
            {"n": [sum(self.put(page, page["body"]) for page in pages)]}
        )

    def _read_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_small_batches(batches):
            bodies = pa.array(map(self.get, batch.to_pylist()), pa.string())
            yield batch.append_column("body", bodies).drop_null()


def iter_small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into small slices to limit the memory a task needs for page bodies."""
    for batch in batches:
        for start in range(0, len(batch), _PAGES_PER_BATCH):
            yield batch.slice(start, _PAGES_PER_BATCH)


def _repartition_and_deduplicate(pages: DataFrame) -> DataFrame:
    return pages.repartition(
        get_shuffle_partitions(pages.sparkSession), *PAGE_KEY
    ).dropDuplicates(PAGE_KEY)
