"""Exact quantiles of integers for groups of any size."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagemirror.runtime.frames import join_null_safe

Rank = Callable[[Column], Column]

_BLOCK_BITS = 16


def percentile_rank(percent: int) -> Rank:
    """Return a function mapping group size to the rank of a percentile (nearest-rank method)."""
    return lambda n: F.ceil((n * percent).cast("decimal(30, 0)") / 100)


def upper_middle_rank(n: Column) -> Column:
    """Return the rank of the median, using the upper median when `n` is even."""
    return F.shiftright(n, 1) + 1


def values_at_ranks(
    df: DataFrame, by: Sequence[str], value_column: str, ranks: Mapping[str, Rank]
) -> DataFrame:
    """Return one column per entry of `ranks` for each group with a non-null 32-bit `value_column`.

    Each entry maps the group size to a 1-based rank, and its column holds the value at that rank.

    Spark's exact percentile collects a group's distinct values in one task. Here the values are
    first counted in blocks of 65,536, and only blocks containing a requested rank are sorted.
    No window partition exceeds 65,536 rows. `df` is scanned twice.
    """
    binned_df = df.where(F.col(value_column).isNotNull()).select(
        *by, value_column, F.shiftright(value_column, _BLOCK_BITS).alias("block")
    )
    count = F.col("count")

    def contains_rank(rank: Rank, cumulative_column: str) -> Column:
        return rank(F.col("group_size")).between(
            F.col(cumulative_column) - count + 1, F.col(cumulative_column)
        )

    group_window = Window.partitionBy(*by)
    target_blocks = (
        binned_df.groupBy(*by, "block")
        .count()
        .withColumn("through_block", F.sum(count).over(group_window.orderBy("block")))
        .withColumn("group_size", F.sum(count).over(group_window))
        .where(
            reduce(
                or_, (contains_rank(rank, "through_block") for rank in ranks.values())
            )
        )
        .select(
            *by,
            "block",
            "group_size",
            (F.col("through_block") - count).alias("before_block")
        )
    )
    block_window = Window.partitionBy(*by, "block").orderBy(value_column)
    histogram = binned_df.groupBy(*by, "block", value_column).count()
    return (
        join_null_safe(histogram, target_blocks, [*by, "block"])
        .withColumn(
            "through_value", F.col("before_block") + F.sum(count).over(block_window)
        )
        .groupBy(*by)
        .agg(
            *(
                F.max(
                    F.when(contains_rank(rank, "through_value"), F.col(value_column))
                ).alias(name)
                for name, rank in ranks.items()
            )
        )
    )
