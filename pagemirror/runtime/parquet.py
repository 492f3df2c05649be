"""Parquet writer tuned for tables that consist mostly of JSON strings."""

from pyspark.sql import DataFrame

from pagemirror.runtime.frames import session_settings
from pagemirror.runtime.paths import StoragePath

# Compresses JSON to about half the size that Spark's default codec does.
COMPRESSION = "zstd"

# Each open file buffers one row group, so these two limits bound a task's memory usage.
MAX_OPEN_FILES = 32
_ROW_GROUP_BYTES = 8 * 2**20

# Number of open files whose buffers add up to the single 128 MiB row group of a default write.
FILES_PER_PLAIN_WRITE = 128 * 2**20 // _ROW_GROUP_BYTES


def write_partitioned(
    df: DataFrame,
    output_dir: StoragePath,
    partition_col: str,
    compression: str | None = COMPRESSION,
    rows_per_file: int | None = None,
) -> None:
    """Write `df` to the new directory `output_dir`, partitioned by `partition_col`.

    By default, Spark sorts each task's rows by the partition column, spilling the JSON to disk.
    Concurrent writers keep one file open per partition instead, and only sort the remaining rows
    once `MAX_OPEN_FILES` is reached.
    """
    writer = df.write.partitionBy(partition_col).option(
        "parquet.block.size", _ROW_GROUP_BYTES
    )
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    settings = {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)}
    with session_settings(df.sparkSession, settings):
        writer.parquet(str(output_dir), compression=compression)
