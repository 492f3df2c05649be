"""Approximate aggregations and ML model predictions."""

from pyspark.sql import DataFrame, SparkSession

from pagemirror.config import PROJECTS, TEXT_FIELDS
from pagemirror.models.awards import predict_awards
from pagemirror.models.departments import predict_departments
from pagemirror.models.topics import find_topics
from pagemirror.operators.fields import cleanse
from pagemirror.operators.records import extract_keyed_records
from pagemirror.operators.skew import materialize_and_join
from pagemirror.queries.inputs import read_base, read_table
from pagemirror.reports import sketches


def approx_run_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct ids and keys per run and the number of record versions seen."""
    records = extract_keyed_records(read_table(spark, data_dir, "landed_pages"))
    return sketches.estimate_run_cardinality(
        records, read_table(spark, data_dir, "job_runs")
    )


def approx_award_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate award amount quantiles for each department."""
    return sketches.estimate_award_quantiles(
        read_base(spark, data_dir, "department", "award_amount")
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent ids, schemes, leaders and organisations in landed records."""
    records = extract_keyed_records(read_table(spark, data_dir, "landed_pages"))
    return sketches.find_frequent_values(records, PROJECTS.key_parts)


def predict_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each project's department from its title and summaries."""
    return predict_departments(read_base(spark, data_dir, "department", *TEXT_FIELDS))


def predict_award_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each project's award amount from its scheme, duration and team."""
    fields = ("members", "department", "start_date", "end_date", "award_amount")
    return predict_awards(read_base(spark, data_dir, *fields))


def summary_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each project a research topic, labelled with the topic's top terms."""
    return find_topics(read_base(spark, data_dir, "department", *TEXT_FIELDS))


def full_summary_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a topic to each of the full summaries stored separately from the records."""
    summaries = read_table(spark, data_dir, "full_summaries")
    departments = read_base(spark, data_dir, "department").select(
        "project_key", "department"
    )
    labelled = materialize_and_join(
        summaries, departments, ["project_key"], ["summary_id"], how="left"
    )
    # Double the number of topics, since each language has its own vocabulary for a topic.
    return find_topics(
        cleanse(labelled, ["summary"]), 24, key="summary_id", texts=["summary"]
    )
