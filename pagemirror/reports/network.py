"""Reports on project members, organisations and their collaboration networks.

Every report takes base rows that include the typed `members` (see `Layout.only`).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemirror.config import PROJECTS
from pagemirror.functions.members import distinct_ids, filter_leaders
from pagemirror.operators.components import connected_components
from pagemirror.operators.pagerank import team_pagerank
from pagemirror.operators.skew import salted_join
from pagemirror.operators.teams import (
    partner_counts,
    build_team_memberships,
    generate_team_pairs,
)
from pagemirror.runtime.concurrency import map_concurrently
from pagemirror.runtime.frames import sum_or_zero
from pagemirror.runtime.scratch import materialise


def summarise_organisation_funding(projects: DataFrame) -> DataFrame:
    """Summarise each organisation's projects, projects led, members and equal share of awards."""
    entries = _explode_party_entries(projects, "organisation_id", "member_id")
    award_share = F.when(
        _is_kind("project"), F.col("award_amount") / F.col("n_parties")
    )
    return entries.groupBy("organisation_id").agg(
        *_project_count_aggregates(),
        F.count_distinct("member_id").alias("n_members"),
        sum_or_zero(award_share).alias("shared_award"),
    )


def summarise_member_portfolios(projects: DataFrame) -> DataFrame:
    """Summarise each member's projects, projects led, affiliations, awards and start date range."""
    entries = _explode_party_entries(projects, "member_id", "organisation_id")
    return entries.groupBy("member_id").agg(
        *_project_count_aggregates(),
        F.count_distinct("organisation_id").alias("n_organisations"),
        sum_or_zero(F.when(_is_kind("project"), F.col("award_amount"))).alias(
            "total_award"
        ),
        F.min("start_date").alias("first_start"),
        F.max("start_date").alias("last_start"),
    )


def _explode_party_entries(
    projects: DataFrame, party_field: str, other_field: str
) -> DataFrame:
    """Explode projects into rows to aggregate by `party_field`, each tagged with a `kind`.

    There is one 'project' row per record that lists the party, one 'lead' row per record that it
    leads, and one 'tie' row per `other_field` id listed with it. Party ids are deduplicated within
    each record's array, which avoids a shuffle by record.
    """
    members = F.col("members")
    party_ids = distinct_ids(members, party_field)
    leader_ids = distinct_ids(filter_leaders(members, PROJECTS.members), party_field)
    null_id = F.lit(None).cast("long")

    def build_entry(kind: str, party_id: Column, other_id: Column = null_id) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            party_id.alias(party_field),
            other_id.alias(other_field),
        )

    entries = F.concat(
        F.transform("parties", lambda party_id: build_entry("project", party_id)),
        F.transform(leader_ids, lambda party_id: build_entry("lead", party_id)),
        F.transform(
            members,
            lambda member: build_entry("tie", member[party_field], member[other_field]),
        ),
    )
    return (
        projects.withColumn("parties", party_ids)
        .withColumn("n_parties", F.size("parties"))
        .select(*projects.drop("members").columns, "n_parties", F.inline(entries))
        .where(F.col(party_field).isNotNull())
    )


def _is_kind(kind: str) -> Column:
    return F.col("kind") == kind


def _project_count_aggregates() -> list[Column]:
    return [
        F.count_if(_is_kind("project")).alias("n_projects"),
        F.count_if(_is_kind("lead")).alias("n_led"),
    ]


def _aggregate_teams(
    projects: DataFrame, id_field: str, *aggregates: Column
) -> DataFrame:
    """Return one row per distinct set of ids, with its project count as `weight`."""
    team = F.sort_array(distinct_ids(F.col("members"), id_field)).alias("team")
    return projects.groupBy(team).agg(F.count("*").alias("weight"), *aggregates)


def count_organisation_pairs(projects: DataFrame) -> DataFrame:
    """Count shared projects per organisation pair, with the first and last reporting year."""
    year_bounds = F.min("reporting_year").alias("first_year"), F.max(
        "reporting_year"
    ).alias("last_year")
    return (
        generate_team_pairs(_aggregate_teams(projects, "organisation_id", *year_bounds))
        .groupBy(F.col("a").alias("organisation_a"), F.col("b").alias("organisation_b"))
        .agg(
            F.sum("weight").alias("n_projects"),
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
        )
    )


def compute_organisation_influence(projects: DataFrame) -> DataFrame:
    """Compute each organisation's partner count and its PageRank weighted by shared projects."""
    memberships = build_team_memberships(_aggregate_teams(projects, "organisation_id"))
    degrees, scores = map_concurrently(
        memberships.sparkSession, memberships.transform, [partner_counts, team_pagerank]
    )
    node_metrics = degrees.join(scores, "node")
    return node_metrics.withColumnsRenamed(
        {"node": "organisation_id", "score": "influence"}
    )


def find_researcher_networks(projects: DataFrame) -> DataFrame:
    """Assign each member to a network: their connected component in the shared-project graph.

    Linking a team's members to its lowest id gives the same components as linking every pair.
    """
    member, anchor = F.col("node"), F.col("anchor")
    memberships = materialise(
        _aggregate_teams(projects, "member_id")
        .withColumn("anchor", F.get("team", 0))
        .select("weight", anchor, F.explode("team").alias("node"))
    )
    components = connected_components(
        memberships.where(member != anchor).select(anchor, member).toDF("a", "b")
    )
    member_components = materialise(
        memberships.groupBy(member)
        .agg(sum_or_zero(F.when(member == anchor, F.col("weight"))).alias("n_anchored"))
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", member))
    )
    networks = member_components.groupBy("component").agg(
        F.min(member).alias("network_id"),
        F.count("*").alias("n_members"),
        F.sum("n_anchored").alias("n_projects"),
    )
    return salted_join(
        member_components, networks, ["component"], spread_by=["node"]
    ).select(member.alias("member_id"), "network_id", "n_members", "n_projects")
