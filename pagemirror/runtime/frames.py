"""Small DataFrame helpers."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from threading import Lock

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_BYTES = 64 * 2**20

# Hash table overhead per entry, excluding the key.
_ENTRY_BYTES = 48

# Maps (session, setting) to its active overrides, newest first, followed by the original value.
_setting_values: dict[tuple[SparkSession, str], list[str | None]] = {}
_settings_lock = Lock()


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, or the default parallelism if not numeric."""
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return (
        int(partitions)
        if partitions.isdigit()
        else spark.sparkContext.defaultParallelism
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local relation of known size that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    return create_local_df(spark, [], schema)


def with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, but evaluate `value` exactly once per row.

    Catalyst inlines a projected expression into every pushed-down filter, which would repeat any
    parsing for each one. Filters on a generator's output cannot be pushed down.
    """
    return rows.select("*", F.explode(F.array(value)).alias(name))


def get_latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` values for each key.

    Partial aggregation reduces duplicates before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in key]
    latest = rows.groupBy(*key).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("latest")
    )
    return latest.select(*key, "latest.*").select(rows.columns)


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping the join keys from the left side."""
    right_aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def unpivot_entries(label: str, entries: Mapping[str, Mapping[str, Column]]) -> Column:
    """Unpivot to one row per entry, with its name in `label` and any number of value columns."""
    structs = [
        F.struct(
            F.lit(name).alias(label),
            *(value.alias(alias) for alias, value in values.items()),
        )
        for name, values in entries.items()
    ]
    return F.inline(F.array(*structs))


def sum_or_zero(value: Column | str) -> Column:
    """Sum `value`, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(value), F.lit(0))


def estimate_lookup_bytes(key: Column | str) -> Column:
    """Return an aggregate estimating the in-memory size of a table of the non-null string keys."""
    return sum_or_zero(F.octet_length(key) + _ENTRY_BYTES)


def estimate_hash_table_bytes(rows: DataFrame) -> int:
    """Estimate the size of `rows` as a hash table. Assumes primitive columns and runs one scan."""
    column_sizes = [
        (
            F.coalesce(F.octet_length(quoted(name)), F.lit(0)) + 8
            if dtype in ("string", "binary")
            else F.lit(8)
        )
        for name, dtype in rows.dtypes
    ]
    return rows.agg(sum_or_zero(sum(column_sizes, F.lit(_ENTRY_BYTES)))).first()[0]


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast join if `size_bytes` is within the limit, otherwise a sort-merge join."""
    return df.hint("broadcast" if size_bytes <= MAX_BROADCAST_BYTES else "merge")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings for queries started in the block, then restore the previous values.

    If blocks overlap across threads, a setting stays overridden until the last one exits.
    """
    with ExitStack() as stack:
        for name, value in settings.items():
            _acquire_setting(spark, name, value)
            stack.callback(_release_setting, spark, name, value)
        yield


def _acquire_setting(spark: SparkSession, name: str, value: str) -> None:
    with _settings_lock:
        previous_values = _setting_values.get((spark, name)) or [
            spark.conf.get(name, None)
        ]
        spark.conf.set(name, value)
        _setting_values[spark, name] = [value, *previous_values]


def _release_setting(spark: SparkSession, name: str, value: str) -> None:
    with _settings_lock:
        values = _setting_values.pop((spark, name))
        values.remove(value)
        if len(values) > 1:
            _setting_values[spark, name] = values
        if values[0] is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, values[0])
