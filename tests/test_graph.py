"""Test graph algorithms against reference solutions and graphs with known structure."""

from collections import Counter
from itertools import combinations, pairwise
from unittest.mock import Mock

import numpy as np
import pytest

from claimloom.analytics import queries
from claimloom.analytics.referrals import build_referral_graph
from claimloom.operators import graph
from claimloom.sources.tables import load_table
from tests.builders import make_df
from tests.comparison import assert_rows_equal


def make_graph(spark, edges, isolated_nodes=()):
    nodes = sorted({node for edge in edges for node in edge[:2]}.union(isolated_nodes))
    return (
        make_df(spark, [(node,) for node in nodes], "node string"),
        make_df(spark, edges, "source string, target string, weight bigint"),
    )


def solve_page_rank(nodes, edges):
    node_index = {node: i for i, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[node_index[target], node_index[source]] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
    return dict(zip(nodes, scores, strict=True))


def test_connected_components_of_chain_star_and_isolated_node(spark):
    chain = [f"c{n:03}" for n in range(200)]
    leaves = [f"s{n:02}" for n in range(50)]
    edges = [(a, b, 1) for a, b in pairwise(chain)] + [
        (leaf, "star", 1) for leaf in leaves
    ]
    assert_rows_equal(
        graph.connected_components(*make_graph(spark, edges, ["lone"])),
        [(node, "c000", 200) for node in chain]
        + [(node, "s00", 51) for node in [*leaves, "star"]]
        + [("lone", "lone", 1)],
    )


def test_community_detection_recovers_cliques_sharing_a_hub(spark):
    cliques = [[f"{letter}{n}" for n in range(6)] for letter in "abcd"]
    edges = [(a, b, 5) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(node, "hub", 2) for clique in cliques for node in clique]
    communities_df = graph.communities(*make_graph(spark, edges, ["lone"]))
    community_by_node = {row.node: row.group_id for row in communities_df.collect()}
    for clique in cliques:
        assert {community_by_node[node] for node in clique} == {clique[0]}
    assert community_by_node["lone"] == "lone"


def test_community_detection_converges_quickly_on_chain_with_increasing_weights(
    spark, monkeypatch
):
    merge_spy = Mock(wraps=graph._merge_ends)
    monkeypatch.setattr(graph, "_merge_ends", merge_spy)
    chain = [f"c{n:03}" for n in range(120)]
    edges = [(a, b, 10 + i) for i, (a, b) in enumerate(pairwise(chain))]
    community_ids = (
        graph.communities(*make_graph(spark, edges))
        .orderBy("node")
        .select("group_id")
        .collect()
    )
    assert community_ids == sorted(community_ids)
    assert 5 <= len(set(community_ids)) <= 20
    assert merge_spy.call_count < 15


def test_referral_communities_have_high_modularity(spark, sample_dir):
    community_rows = queries.referral_communities(spark, sample_dir).collect()
    community_by_node = {row.provider_id: row.community_id for row in community_rows}
    claims_df = load_table(spark, sample_dir, "claims")
    nodes, edges = (df.collect() for df in build_referral_graph(claims_df))
    assert sorted(row.provider_id for row in community_rows) == sorted(
        row.node for row in nodes
    )
    assert {row.community_id: row.community_size for row in community_rows} == Counter(
        community_by_node.values()
    )

    total_weight = sum(edge.weight for edge in edges)
    internal_weight = 0
    volumes = Counter()
    for source, target, weight in edges:
        internal_weight += weight * (
            community_by_node[source] == community_by_node[target]
        )
        volumes[community_by_node[source]] += weight
        volumes[community_by_node[target]] += weight
    assert (
        internal_weight / total_weight
        - sum((volume / 2 / total_weight) ** 2 for volume in volumes.values())
        > 0.8
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_referral_influence_is_within_one_percent_of_exact_page_rank(
    spark, request, folder
):
    if folder == "odd_dir":
        request.getfixturevalue("as_if_large")
    data_dir = request.getfixturevalue(folder)
    referrals_df = load_table(spark, data_dir, "claims").select(
        "referring_provider_id", "provider_id"
    )
    referral_counts = Counter(map(tuple, referrals_df.collect()))
    nodes = sorted(
        {node for pair in referral_counts for node in pair if node is not None}
    )
    edges = [
        (a, b, count) for (a, b), count in referral_counts.items() if a not in (None, b)
    ]
    scores = dict(queries.referral_influence(spark, data_dir).collect())
    assert scores == pytest.approx(solve_page_rank(nodes, edges), rel=0.01)
    assert sum(scores.values()) == pytest.approx(1)


def test_page_rank_propagates_from_hub_to_end_of_chain(spark):
    chain = [f"c{n:02}" for n in range(30)]
    edges = [(f"leaf{n}", chain[0], 1) for n in range(200)]
    edges += [(a, b, 1) for a, b in pairwise(chain)]
    scores = dict(graph.page_rank(*make_graph(spark, edges)).collect())
    assert scores == pytest.approx(solve_page_rank(sorted(scores), edges), rel=0.01)


@pytest.mark.parametrize("names", [[], ["a", "b"]])
def test_graphs_without_edges(spark, names):
    nodes_df, edges_df = make_graph(spark, [], names)
    assert_rows_equal(
        graph.page_rank(nodes_df, edges_df), [(node, 0.5) for node in names]
    )
    assert_rows_equal(
        graph.communities(nodes_df, edges_df), [(node, node, 1) for node in names]
    )
