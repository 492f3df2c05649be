"""Reports on researchers, organisations and their collaboration networks."""

from pyspark.sql import DataFrame, SparkSession

from pagemirror.queries.inputs import read_base
from pagemirror.reports import network


def organisation_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise projects, members and funding by organisation without double-counting awards."""
    return network.summarise_organisation_funding(
        read_base(spark, data_dir, "members", "award_amount")
    )


def member_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each researcher's projects, leadership roles, affiliations and funding."""
    base = read_base(spark, data_dir, "members", "start_date", "award_amount")
    return network.summarise_member_portfolios(base)


def organisation_collaboration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared projects for each pair of collaborating organisations."""
    return network.count_organisation_pairs(
        read_base(spark, data_dir, "members", "reporting_year")
    )


def organisation_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each organisation's centrality in the collaboration network."""
    return network.compute_organisation_influence(read_base(spark, data_dir, "members"))


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of researchers linked by shared projects."""
    return network.find_researcher_networks(read_base(spark, data_dir, "members"))
