"""Read an export: a directory of the job's operational tables, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from pagemirror.config import PROJECTS
from pagemirror.runs import RUN_SCHEMA, Run, read_schedule
from pagemirror.runtime.paths import StoragePath

_PAGE_FILES_SCHEMA = (
    "run_id bigint, listing_id bigint, page_nr int, host string, landed_at timestamp_ntz,"
    " body string"
)

SCHEMAS = {
    "job_runs": RUN_SCHEMA,
    "listings": "listing_id bigint, host string, url string",
    "api_responses": (
        "run_id bigint, listing_id bigint, page_nr int, attempt int, host string,"
        " requested_at timestamp_ntz, logged_at timestamp_ntz, elapsed_ms int, http_status int,"
        " body string"
    ),
    "landed_pages": _PAGE_FILES_SCHEMA,
    "resumed_pages": _PAGE_FILES_SCHEMA,
    "raw_projects": PROJECTS.raw_schema,
    "column_specs": "alias string, json_path string, dtype string",
    "full_summaries": "summary_id bigint, project_key string, language string, summary string",
}

_BATCH_BYTES_PER_CORE = 64 * 2**20


class Export:
    """Batch and streaming reader for the tables in an export."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = StoragePath(spark, data_dir)

    def runs(self, environment: str | None = None) -> list[Run]:
        """Return the runs in `job_runs` in run order, optionally filtered by environment."""
        runs = read_schedule(self.read("job_runs"))
        return [run for run in runs if environment in (None, run.environment)]

    def path(self, table: str) -> StoragePath:
        return self.folder / f"{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table as stored, using its declared schema if it has one."""
        reader = (
            self.spark.read.schema(SCHEMAS[table])
            if table in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(str(self.path(table)))

    def stream(self, table: str) -> DataFrame:
        """Read a table as a file stream. File order is not guaranteed."""
        reader = self.spark.readStream.option(
            "maxBytesPerTrigger", self.bytes_per_batch()
        )
        # The streaming file source accepts a directory or a glob, but not a single file path.
        path = self.path(table)
        source_path = self.folder / f"{{{table}.parquet}}" if path.is_file() else path
        return reader.schema(SCHEMAS[table]).parquet(str(source_path))

    def bytes_per_batch(self) -> int:
        """Return a micro-batch size that keeps every core busy and fits in cluster memory."""
        return self.spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
