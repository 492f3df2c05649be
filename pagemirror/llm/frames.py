"""DataFrame helpers for Arrow text UDFs, materializing intermediate results and sizing shuffles."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemirror.llm.arrays import is_run_start, slices_by_weight
from pagemirror.llm.text import text_or_empty
from pagemirror.runtime.frames import (
    broadcast_if_small,
    estimate_hash_table_bytes,
    session_settings,
    get_shuffle_partitions,
)
from pagemirror.runtime.paths import StoragePath, TemporaryFolder, unique_name
from pagemirror.runtime.scratch import materialise

# Composite document key: `version` distinguishes different texts that incorrectly share an id.
DOCUMENT_KEY = ["doc_id", "version"]

SLICE_BYTES = 2**19

# An id with more rows than this is treated as a hot key, and its rows are deduplicated.
HOT_KEY_ROWS = 256

_SHARDS_PER_TASK = 3

# Clean up shuffle files after each step and cap the size of Arrow batches sent to Python workers.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def version() -> Column:
    return F.hash(text_or_empty())


def select_docs_with_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `version` and `text` (empty if null) from rows with a non-null id."""
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"),
        version().alias("version"),
        text_or_empty().alias("text"),
    )


def deduplicate_hot_keys(df: DataFrame, id_column: str) -> DataFrame:
    """Drop duplicate rows for hot keys, leaving all other rows unchanged.

    Intended for steps that group by id and count duplicate rows once. Only ids are shuffled to
    detect hot keys, and their duplicates are reduced map-side.
    """
    key_counts = df.groupBy(id_column).count()
    hot_keys = materialize(
        key_counts.where(F.col("count") > HOT_KEY_ROWS).select(id_column)
    )
    n_bytes = estimate_hash_table_bytes(hot_keys)
    if not n_bytes:
        return df
    hot_keys = broadcast_if_small(hot_keys, n_bytes)
    deduplicated = df.join(hot_keys, id_column, "left_semi").distinct()
    return (
        df.join(hot_keys, id_column, "left_anti").union(deduplicated).select(df.columns)
    )


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared scratch folder and clean up its upstream shuffle files."""
    with session_settings(df.sparkSession, _STEP_SETTINGS):
        return materialise(df)


def publish(df: DataFrame, folder: StoragePath, name: str) -> None:
    """Atomically write `df` as a new Parquet table called `name` in `folder`."""
    with TemporaryFolder(folder, "_staging") as staging:
        with session_settings(df.sparkSession, _STEP_SETTINGS):
            df.write.parquet(str(staging / name))
        (staging / name).rename_to(folder / name)


def shard_count(spark: SparkSession, total_size: int, shard_size: int) -> int:
    """Return a shard count that balances tasks and keeps the mean size within `shard_size`."""
    return max(
        _SHARDS_PER_TASK * get_shuffle_partitions(spark), -(-total_size // shard_size)
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` to `df` as a top-level column."""
    temp_column = f"_{unique_name()}"
    df = df.withColumn(temp_column, struct)
    fields = df.schema[temp_column].dataType.names
    return df.withColumns({field: F.col(temp_column)[field] for field in fields}).drop(
        temp_column
    )


def with_document_results(
    docs: DataFrame, results: DataFrame, n_bytes: int
) -> DataFrame:
    """Left join `docs` to `results`, which must have at most one row per `DOCUMENT_KEY`.

    `n_bytes` is the size of `results`. The texts are shuffled only if it is too large to broadcast.
    """
    id_column, version_column, struct_column = (f"_{unique_name()}" for _ in range(3))
    packed = results.select(
        *DOCUMENT_KEY, F.struct(results.drop(*DOCUMENT_KEY).columns)
    )
    join_condition = (F.col("doc_id") == F.col(id_column)) & (
        version() == F.col(version_column)
    )
    packed = broadcast_if_small(
        packed.toDF(id_column, version_column, struct_column), n_bytes
    )
    joined = docs.join(packed, join_condition, "left")
    return with_struct_fields(joined, F.col(struct_column)).drop(
        id_column, version_column, struct_column
    )


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Group whole texts into slices by byte size to bound memory, as Spark batches by row count."""
    return slices_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], schema: str, max_bytes: int = SLICE_BYTES
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to slices of a batch, with one result per text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in text_slices(texts, max_bytes):
                yield func(texts[text_slice])

    # Mark as nondeterministic so Catalyst doesn't inline the UDF into filters and run it twice.
    return F.arrow_udf(process_batches, schema).asNondeterministic()


def bind_shard_function(
    func: Callable[..., pa.Table], *args
) -> Callable[[pa.Table], pa.Table]:
    """Bind the leading `args` of `func` for `applyInArrow`, which does not accept a `partial`."""

    def process_shard(shard: pa.Table) -> pa.Table:
        return func(*args, shard)

    return process_shard


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], key_column: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Yield `(key, batches)` for a sorted numeric `key_column` without buffering whole groups."""

    def split_by_key() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key_column].to_numpy()
            for start, end in pairwise(
                [*np.flatnonzero(is_run_start(keys)), len(keys)]
            ):
                yield int(keys[start]), batch[start:end]

    for key, group in groupby(split_by_key(), itemgetter(0)):
        yield key, map(itemgetter(1), group)
