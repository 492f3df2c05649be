"""Test connected components, pairs, partner counts and PageRank against brute-force results."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import pytest

from pagemirror.operators.components import connected_components
from pagemirror.operators.pagerank import team_pagerank
from pagemirror.operators.teams import (
    partner_counts,
    build_team_memberships,
    generate_team_pairs,
)
from pagemirror.queries import network
from pagemirror.queries.sql import build_expected_sql
from pagemirror.runtime.frames import create_local_df
from tests import brute_force
from tests.builders import collect_sorted_rows, write_export
from tests.comparing import fetch_sql_rows

# A path graph, a star graph, two large overlapping teams, a duplicated team and an isolated node.
TEAMS = [
    *({node, node + 1} for node in range(30)),
    *({100, node} for node in range(101, 140)),
    set(range(200, 260)),
    set(range(240, 290)) | {100},
    *[{-1, 2**62, 250}] * 5,
    {999},
]


def create_teams_df(spark, teams):
    weights = Counter(tuple(sorted(team)) for team in teams)
    return create_local_df(spark, weights.items(), "team array<bigint>, weight bigint")


def read_teams(data_dir: str, id_field: str) -> list[set]:
    members_sql = build_expected_sql("parse_nested_members")
    sql = f"SELECT list({id_field}) FROM ({members_sql}) WHERE {id_field} NOTNULL GROUP BY project_key"
    return [set(team) for (team,) in fetch_sql_rows(data_dir, sql)]


@pytest.mark.parametrize("broadcast_limit", [0, 2**20])
def test_connected_components_on_path_star_and_random_graphs(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(
        "pagemirror.operators.skew.MAX_BROADCAST_BYTES", broadcast_limit
    )
    rng = Random(0)
    edges = [
        *pairwise(rng.sample(range(300), 300)),
        *((1000, leaf) for leaf in range(1001, 1200)),
        *((rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(100)),
        (5000, 5000),
    ]
    nodes_by_component = defaultdict(set)
    edges_df = create_local_df(spark, edges * 2, "a bigint, b bigint")
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == brute_force.components(
        list(map(set, edges))
    )


def test_blockwise_pair_generation_emits_each_team_pair_once(spark):
    pairs_df = (
        generate_team_pairs(create_teams_df(spark, TEAMS), nodes_per_block=7)
        .groupBy("a", "b")
        .sum("weight")
    )
    expected = Counter(pair for team in TEAMS for pair in combinations(sorted(team), 2))
    assert {(a, b): weight for a, b, weight in pairs_df.collect()} == expected


def test_partner_counts_and_pagerank_match_brute_force_with_sharded_hubs(spark):
    memberships_df = build_team_memberships(create_teams_df(spark, TEAMS))
    expected = brute_force.influence(TEAMS)
    assert dict(partner_counts(memberships_df).collect()) == {
        node: n for node, (n, _) in expected.items()
    }
    scores = dict(team_pagerank(memberships_df, seats_per_share=4).collect())
    assert scores == pytest.approx(
        {node: s for node, (_, s) in expected.items()}, rel=1e-3
    )
    assert sum(scores.values()) == pytest.approx(1)


def test_partner_counts_avoid_pair_explosion_for_large_overlapping_teams(spark):
    teams = [
        set(range(60_000)),
        set(range(30_000, 90_000)),
        *({i, -i} for i in range(1, 101)),
    ]
    counts_df = (
        partner_counts(build_team_memberships(create_teams_df(spark, teams)))
        .groupBy("n_partners")
        .count()
    )
    assert collect_sorted_rows(counts_df) == [
        (1, 100),
        (59_999, 59_900),
        (60_000, 100),
        (89_999, 30_000),
    ]


def test_partner_counts_for_many_large_randomly_overlapping_teams(spark):
    rng = Random(0)
    teams = [
        set(rng.sample(range(4000), size))
        for size in [2000] * 16 + [30] * 20 + [3] * 500
    ]
    adjacency_masks = defaultdict(int)
    for team in teams:
        mask = sum(1 << node for node in team)
        adjacency_masks.update({node: adjacency_masks[node] | mask for node in team})
    counts_df = partner_counts(build_team_memberships(create_teams_df(spark, teams)))
    assert dict(counts_df.collect()) == {
        node: mask.bit_count() - 1 for node, mask in adjacency_masks.items()
    }


@pytest.mark.parametrize("export", ["sample_export", "awkward_export"])
def test_organisation_influence(request, spark, export):
    data_dir = request.getfixturevalue(export)
    expected = brute_force.influence(read_teams(data_dir, "organisation_id"))
    assert collect_sorted_rows(network.organisation_influence(spark, data_dir)) == [
        (node, n_partners, pytest.approx(score, rel=1e-3))
        for node, (n_partners, score) in expected.items()
    ]


@pytest.mark.parametrize("export", ["sample_export", "awkward_export"])
def test_collaboration_components(request, spark, export):
    data_dir = request.getfixturevalue(export)
    teams = read_teams(data_dir, "member_id")
    expected = []
    for component in brute_force.components(teams):
        summary = (
            min(component),
            len(component),
            sum(team <= component for team in teams),
        )
        expected += [(member_id, *summary) for member_id in component]
    assert collect_sorted_rows(
        network.collaboration_components(spark, data_dir)
    ) == sorted(expected)


def test_network_queries_return_no_rows_for_empty_export(spark, tmp_path):
    data_dir = write_export(tmp_path)
    assert network.organisation_influence(spark, data_dir).isEmpty()
    assert network.collaboration_components(spark, data_dir).isEmpty()
