"""Materialise intermediate results to shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from pagemirror.runtime.parquet import FILES_PER_PLAIN_WRITE, write_partitioned
from pagemirror.runtime.paths import StoragePath, TemporaryFolder

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("short_lived", default=None)


def scratch_folder(spark: SparkSession) -> StoragePath:
    """A new, empty folder under `spark.checkpoint.dir`, removed when the application exits."""
    scratch_dir = TemporaryFolder(
        StoragePath(spark, _get_scratch_root(spark)), "pagemirror"
    )
    stack = _cleanup_stack.get()
    return stack.enter_context(scratch_dir) if stack else scratch_dir


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete scratch directories created in this block when it exits.

    DataFrames backed by those directories must not be used afterwards.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pagemirror-"))
    return sc.getCheckpointDir()


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to scratch space as Parquet and read it back.

    Unlike a checkpoint, Parquet allows column pruning in downstream steps and gives Spark
    accurate size statistics for choosing a join strategy.
    """
    spark = df.sparkSession
    path = str(scratch_folder(spark) / "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialise_by(
    df: DataFrame, partition_col: str, values: Iterable[int]
) -> DataFrame:
    """Materialise the rows whose `partition_col` is in `values`, partitioned by that column.

    This enables partition pruning. Long value lists are written in several passes, so tasks avoid
    sorting and buffer no more data than they would for a single-file write.
    """
    spark = df.sparkSession
    scratch_dir = scratch_folder(spark)
    distinct_values = list(dict.fromkeys(values))
    for start in range(0, len(distinct_values), FILES_PER_PLAIN_WRITE):
        in_current_pass = df[partition_col].isin(
            distinct_values[start : start + FILES_PER_PLAIN_WRITE]
        )
        write_partitioned(
            df.where(in_current_pass), scratch_dir / f"pass={start}", partition_col
        )
    return spark.read.schema(df.schema).parquet(str(scratch_dir)).select(df.columns)
