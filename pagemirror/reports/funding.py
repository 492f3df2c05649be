"""Funding allocation reports. Every report takes rows of the base table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagemirror.config import TEXT_FIELDS
from pagemirror.functions.words import words
from pagemirror.operators.quantiles import (
    percentile_rank,
    upper_middle_rank,
    values_at_ranks,
)
from pagemirror.operators.skew import salted_join
from pagemirror.runtime.frames import join_null_safe, unpivot_entries, sum_or_zero
from pagemirror.runtime.scratch import materialise


def summarise_by_department_and_year(base: DataFrame) -> DataFrame:
    """Count projects and non-null awards, and sum the awards, per department and reporting year."""
    return base.groupBy("department", "reporting_year").agg(
        F.count("*").alias("n_projects"),
        F.count("award_amount").alias("n_awards"),
        F.sum("award_amount").alias("total_award"),
    )


def roll_up_awards(base: DataFrame) -> DataFrame:
    """Roll up project and leader counts, total award and exact median award at three levels.

    `group_level` is 2 for a sub-department, 1 for a department and 0 for the grand total.
    """
    facts = materialise(
        base.select("department", "sub_department", "leader_member_id", "award_amount")
    )
    level = F.col("group_level")
    exploded = facts.withColumn("group_level", F.explode(F.lit([0, 1, 2]))).withColumns(
        {
            "department": F.when(level >= 1, F.col("department")),
            "sub_department": F.when(level == 2, F.col("sub_department")),
        }
    )
    group_keys = ["group_level", "department", "sub_department"]
    totals = exploded.groupBy(group_keys).agg(
        F.count("*").alias("n_projects"),
        F.count_distinct("leader_member_id").alias("n_leaders"),
        F.sum("award_amount").alias("total_award"),
    )
    median_ranks = {"low": percentile_rank(50), "high": upper_middle_rank}
    medians = values_at_ranks(
        exploded, group_keys, "award_amount", median_ranks
    ).select(*group_keys, (F.col("low") / 2 + F.col("high") / 2).alias("median_award"))
    return join_null_safe(totals, medians, group_keys, "left")


def get_top_awards(base: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` largest awards per scheme. Each task applies the limit before the shuffle."""
    rank_window = Window.partitionBy("funding_scheme_id").orderBy(
        F.desc("award_amount"), "project_key"
    )
    return (
        base.dropna(subset=["funding_scheme_id", "award_amount"])
        .withColumn("award_rank", F.row_number().over(rank_window))
        .where(F.col("award_rank") <= top_n)
        .select(
            "funding_scheme_id", "award_rank", "project_key", "title", "award_amount"
        )
    )


def compute_scheme_trend(base: DataFrame) -> DataFrame:
    """Compute each scheme's yearly total, year-over-year change, running total and yearly share."""
    year = F.col("reporting_year")
    total = F.col("total_award")
    scheme_totals = materialise(
        base.where(year.isNotNull())
        .groupBy("funding_scheme_id", year)
        .agg(
            F.count("*").alias("n_projects"),
            sum_or_zero("award_amount").alias("total_award"),
        )
    )
    year_totals = scheme_totals.groupBy(year).agg(F.sum(total).alias("year_award"))
    scheme_window = Window.partitionBy("funding_scheme_id").orderBy(year.cast("long"))
    return salted_join(
        scheme_totals, year_totals, ["reporting_year"], ["funding_scheme_id"]
    ).select(
        *scheme_totals.columns,
        (total - F.sum(total).over(scheme_window.rangeBetween(-1, -1))).alias(
            "award_change"
        ),
        F.sum(total).over(scheme_window).alias("running_award"),
        F.try_divide(total, "year_award").alias("year_share"),
    )


def summarise_by_keyword(base: DataFrame) -> DataFrame:
    """Count the projects that mention each word, and sum their awards, per reporting year."""
    word = F.explode(F.array_distinct(words(*TEXT_FIELDS))).alias("word")
    return (
        base.select(word, "reporting_year", "award_amount")
        .groupBy("word", "reporting_year")
        .agg(
            F.count("*").alias("n_projects"),
            sum_or_zero("award_amount").alias("total_award"),
        )
    )


def find_implausible_values(base: DataFrame, factor: float = 20) -> DataFrame:
    """Find reversed date ranges, non-positive amounts and outlier amounts.

    An outlier is above its scheme's median times `factor`, or below that median divided by `factor`.
    """
    facts = materialise(
        base.select(
            "project_key",
            "funding_scheme_id",
            "award_amount",
            (F.col("end_date") < F.col("start_date")).alias("is_reversed"),
        )
    )
    scheme_key = ["funding_scheme_id"]
    amount = F.col("award_amount").cast("long")
    median = F.col("median").cast("long")
    medians = values_at_ranks(
        facts.where(amount > 0),
        scheme_key,
        "award_amount",
        {"median": percentile_rank(50)},
    )
    checks: dict[str, Column] = {
        "ends_before_start": F.col("is_reversed"),
        "amount_not_positive": amount <= 0,
        "amount_outlier": (amount > 0)
        & ((amount > median * factor) | (amount * factor < median)),
    }
    findings = unpivot_entries(
        "finding", {name: {"applies": check} for name, check in checks.items()}
    )
    reported_median = F.when(F.col("finding") == "amount_outlier", F.col("median"))
    return (
        salted_join(facts, medians, scheme_key, spread_by=["project_key"], how="left")
        .select("project_key", "median", findings)
        .where("applies")
        .select("project_key", "finding", reported_median.alias("scheme_median"))
    )
