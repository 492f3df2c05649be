"""Replay a stored table as a stream of ordered micro-batches."""

import math
import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemirror.runtime.parquet import write_partitioned
from pagemirror.runtime.paths import StoragePath
from pagemirror.runtime.scratch import materialise, scratch_folder

_BATCH_COLUMN = "arrival_batch"


def replay_as_stream(
    df: DataFrame, order_by: Sequence[str], n_batches: int
) -> DataFrame:
    """Return `df` as a stream with the same schema and micro-batches ordered by `order_by`.

    Rows are spooled to one directory per sort key range. Only the `order_by` columns are shuffled
    to compute the ranges. End `order_by` with a unique key so that rows with equal timestamps can
    still be split across batches. At most about two files are written per batch and core,
    regardless of the row count.
    """
    spark = df.sparkSession
    spool_dir = scratch_folder(spark) / "arrivals"
    n_cores = spark.sparkContext.defaultParallelism
    batched_df = df.withColumn(
        _BATCH_COLUMN, _assign_batch_nr(df.select(*order_by), n_batches, n_cores)
    )
    rows_per_file = math.ceil(df.count() / (n_batches * n_cores))
    write_partitioned(
        batched_df.coalesce(n_cores),
        spool_dir,
        _BATCH_COLUMN,
        rows_per_file=rows_per_file,
    )
    files_per_batch = _prepare_batch_files(
        [spool_dir / f"{_BATCH_COLUMN}={i}" for i in range(n_batches)]
    )
    # Disable Spark's cache of unread files, which could run out partway through a batch.
    reader = spark.readStream.schema(df.schema).options(
        maxFilesPerTrigger=files_per_batch, maxCachedFiles=0, recursiveFileLookup=True
    )
    return reader.parquet(str(spool_dir))


def _assign_batch_nr(
    keys_df: DataFrame, n_batches: int, tasks_per_batch: int
) -> Column:
    """Return each row's zero-based batch number, using `n_batches` similarly sized key ranges."""
    sort_key = F.struct(*keys_df.columns)
    lower_bounds_df = materialise(
        keys_df.repartitionByRange(n_batches * tasks_per_batch, *keys_df.columns)
        .withColumn(_BATCH_COLUMN, F.floor(F.spark_partition_id() / tasks_per_batch))
        .groupBy(_BATCH_COLUMN)
        .agg(F.min(sort_key).alias("start"))
    )
    bounds = lower_bounds_df.select(F.sort_array(F.collect_list("start"))).scalar()
    bounds_reached = (
        F.when(sort_key >= F.get(bounds, i), 1).otherwise(0)
        for i in range(1, n_batches)
    )
    return sum(bounds_reached, F.lit(0))


def _prepare_batch_files(batch_dirs: list[StoragePath]) -> int:
    """Prepare each directory to be read as one micro-batch and return the files per trigger.

    Spark reads a fixed number of files per trigger, oldest first. The directories are therefore
    padded to the same file count with empty files, which yield no rows, and all files are given
    increasing modification times.
    """
    batch_dirs = [batch_dir for batch_dir in batch_dirs if batch_dir.exists()]
    n_files = max((len(batch_dir.names()) for batch_dir in batch_dirs), default=1)
    for batch_dir in batch_dirs:
        for i in range(len(batch_dir.names()), n_files):
            (batch_dir / f"empty-{i}").write_text("")
    files = [batch_dir / name for batch_dir in batch_dirs for name in batch_dir.names()]
    base_mtime_ms = int(time.time() - len(files)) * 1000
    for position, file in enumerate(files):
        file.set_modified(base_mtime_ms + position * 1000)
    return n_files
