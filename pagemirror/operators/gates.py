"""Not-null and uniqueness checks that keys must pass before a table is written."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemirror.config import PROJECTS, Layout
from pagemirror.errors import KeyValidationError
from pagemirror.runtime.frames import sum_or_zero


def key_counts(
    df: DataFrame,
    key_columns: Sequence[str],
    filled: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Count null and duplicate keys, for the whole table or for each `by` group.

    `null_count` counts the rows in which any key column is null. Among the remaining rows,
    `duplicate_count` counts the keys that occur more than once and `duplicate_rows` their rows.
    Columns in `filled` are checked for nulls only, with each count reported as `null_<column>`.

    Requires one shuffle of the key columns, with duplicates combined by map-side aggregation.
    """
    null_checks = {f"null_{name}": F.col(name).isNull() for name in filled}
    per_key = df.groupBy(*by, *key_columns).agg(
        F.count("*").alias("n_copies"),
        *(F.count_if(is_null).alias(name) for name, is_null in null_checks.items()),
    )
    n_copies = F.col("n_copies")
    has_null_key = reduce(or_, (F.col(name).isNull() for name in key_columns))
    is_duplicate = ~has_null_key & (n_copies > 1)
    return per_key.groupBy(*by).agg(
        sum_or_zero(n_copies).alias("n_rows"),
        sum_or_zero(F.when(has_null_key, n_copies)).alias("null_count"),
        F.count_if(is_duplicate).alias("duplicate_count"),
        sum_or_zero(F.when(is_duplicate, n_copies)).alias("duplicate_rows"),
        *(sum_or_zero(name).alias(name) for name in null_checks),
    )


def count_nulls(df: DataFrame, columns: list[str]) -> DataFrame:
    """Return the `null_count` for each `column_name`, in a single pass with no shuffle by key."""
    null_counts = [F.count_if(F.col(name).isNull()).alias(name) for name in columns]
    return df.agg(*null_counts).unpivot([], columns, "column_name", "null_count")


def with_passed_flag(counts: DataFrame) -> DataFrame:
    """Add a `passed` column that is true when there are no nulls or duplicates."""
    return counts.withColumn(
        "passed", (F.col("null_count") == 0) & (F.col("duplicate_count") == 0)
    )


def require_non_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Return `df`, or raise `KeyValidationError` on nulls in `columns`. Duplicates are allowed."""
    if failure := count_nulls(df, columns).where(F.col("null_count") > 0).first():
        raise KeyValidationError(failure.column_name, failure.null_count, 0)
    return df


def require_unique_key(
    df: DataFrame, key_columns: Sequence[str], filled: Sequence[str] = ()
) -> DataFrame:
    """Return `df` if the key is non-null and unique and the `filled` columns have no nulls.

    Otherwise raise `KeyValidationError`. Even identical rows are never deduplicated: duplicates
    mean that the source changed while it was read, so other records may have been skipped.
    """
    counts = key_counts(df, key_columns, filled).first()
    for name in filled:
        if counts[f"null_{name}"]:
            raise KeyValidationError(name, counts[f"null_{name}"], 0)
    if counts.null_count or counts.duplicate_count:
        raise KeyValidationError(
            ", ".join(key_columns), counts.null_count, counts.duplicate_count
        )
    return df


def require_id_and_key(df: DataFrame, layout: Layout = PROJECTS) -> DataFrame:
    """Validate that every raw or base table row has a non-null id and a unique, non-null key."""
    return require_unique_key(df, [layout.key_column], filled=[layout.id_field])
