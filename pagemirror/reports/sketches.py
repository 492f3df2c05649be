"""Low-cost approximate metrics for size and skew. Only fixed-size sketches are shuffled, not rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagemirror.config import PROJECTS, Layout

# 2**15 registers give a standard error of 0.6%.
_HLL_BITS = 15


def estimate_run_cardinality(
    records: DataFrame, runs: DataFrame, layout: Layout = PROJECTS
) -> DataFrame:
    """Estimate each run's distinct ids and keys, and its environment's cumulative distinct versions.

    The cumulative count merges the per-run HyperLogLog sketches, so no record is read twice.
    """

    def build_sketch(name: str) -> Column:
        # Hash the value first, because the sketch ignores empty strings.
        return F.hll_sketch_agg(
            F.when(F.col(name).isNotNull(), F.xxhash64(name)), _HLL_BITS
        )

    run_stats = records.groupBy("run_id").agg(
        F.count("*").alias("n_records"),
        F.hll_sketch_estimate(build_sketch(layout.id_field)).alias("distinct_ids"),
        F.hll_sketch_estimate(build_sketch(layout.key_column)).alias("distinct_keys"),
        build_sketch("row_hash").alias("versions"),
    )
    env_window = Window.partitionBy("environment").orderBy("started_at", "run_id")
    return run_stats.join(runs, "run_id").select(
        "run_id",
        "n_records",
        "distinct_ids",
        "distinct_keys",
        F.hll_sketch_estimate(F.hll_union_agg("versions").over(env_window)).alias(
            "versions_so_far"
        ),
    )


def estimate_award_quantiles(
    base: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate award percentiles per department.

    Each estimate is an actual award amount with a relative rank error of at most `rank_error`.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(
        "award_amount", fractions, math.ceil(1 / rank_error)
    )
    return (
        base.where(F.col("award_amount").isNotNull())
        .groupBy("department")
        .agg(F.count("*").alias("n_awards"), estimates.alias("award_estimate"))
        .withColumn("percentile_nr", F.lit(list(percentiles)))
        .select(
            "department",
            "n_awards",
            F.inline(F.arrays_zip("percentile_nr", "award_estimate")),
        )
        .select("department", "percentile_nr", "n_awards", "award_estimate")
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find each column's values that occur in at least `min_share` of rows, with estimated counts.

    Counts come from a Misra-Gries sketch, with an error below 10% of `min_share`. The threshold is
    75% of `min_share`, so slightly rarer values may be included, but there are no false negatives.
    """
    threshold = 0.75 * min_share
    n_reported = F.lit(math.ceil(2 / min_share))
    n_tracked = F.lit(math.ceil(40 / min_share))
    top_k_aggregates = [
        F.call_function("approx_top_k", F.col(name), n_reported, n_tracked).alias(name)
        for name in columns
    ]
    return (
        df.agg(F.count("*").alias("n_records"), *top_k_aggregates)
        .unpivot("n_records", list(columns), "column_name", "counters")
        .select("column_name", F.inline("counters"), "n_records")
        .where(
            F.col("item").isNotNull()
            & (F.col("count") >= threshold * F.col("n_records"))
        )
        .withColumnsRenamed({"item": "frequent_value", "count": "estimated_count"})
    )
