"""Funding analytics queries over the base table."""

from pyspark.sql import DataFrame, SparkSession

from pagemirror.config import TEXT_FIELDS
from pagemirror.queries.inputs import read_base
from pagemirror.reports import funding, periods


def awards_by_department_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate project counts and award amounts by department and reporting year."""
    base = read_base(spark, data_dir, "department", "reporting_year", "award_amount")
    return funding.summarise_by_department_and_year(base)


def awards_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up funding by sub-department and department, with a grand total."""
    base = read_base(spark, data_dir, "department", "sub_department", "award_amount")
    return funding.roll_up_awards(base)


def top_awards_per_scheme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest awards for each funding scheme."""
    return funding.get_top_awards(read_base(spark, data_dir, "title", "award_amount"))


def scheme_funding_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scheme's yearly total, change, running total and share of all funding."""
    return funding.compute_scheme_trend(
        read_base(spark, data_dir, "reporting_year", "award_amount")
    )


def funding_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate project counts and award amounts by keyword and year."""
    base = read_base(spark, data_dir, *TEXT_FIELDS, "reporting_year", "award_amount")
    return funding.summarise_by_keyword(base)


def implausible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that are well-formed but fail plausibility checks."""
    base = read_base(spark, data_dir, "start_date", "end_date", "award_amount")
    return funding.find_implausible_values(base)


def active_projects_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise active projects by department and month, prorating each award by day."""
    base = read_base(
        spark, data_dir, "department", "start_date", "end_date", "award_amount"
    )
    return periods.summarise_active_by_month(base)


def overlapping_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the other grants that each project's leader holds at the same time."""
    base = read_base(spark, data_dir, "start_date", "end_date", "award_amount")
    return periods.summarise_overlapping_grants(base)
