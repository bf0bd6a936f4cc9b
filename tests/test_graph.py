"""Tests for the graph operators against a reference breadth-first search, on one graph of edge-case topologies."""

import math
import random
from collections import Counter, defaultdict

import pytest

from crewledger.operators.graph import (
    connected_components,
    aggregate_downstream_edges,
    find_reachable_sinks,
    find_reachable_pairs,
)
from crewledger.sources.stores import list_folder
from crewledger.sources.workspace import get_shared_folder
from tests.building import make_df
from tests.comparing import collect_rows
from tests.explaining import intermediate_sizes

_rng = random.Random(3)
GRAPH_CASES = {
    "long chain": [(node, node + 1) for node in range(70)],
    "closed cycle with a tail": [(0, 1), (1, 2), (2, 3), (3, 1)],
    "cycle with a way out": [(0, 1), (1, 0), (1, 2), (2, 3), (3, 4), (9, 3)],
    "diamond with a shortcut": [(0, 1), (0, 2), (1, 3), (2, 3), (3, 4), (0, 4), (4, 5)],
    "self link and parallel links": [(0, 0), (1, 2), (1, 2), (2, 3)],
    "hub": [(node, 0) for node in range(1, 30)] + [(0, node) for node in range(30, 40)],
    "long cycle through a fork, entered midway": [
        (node, (node + 1) % 9) for node in range(9)
    ]
    + [(0, 4), (20, 6)],
    **{
        f"random {size}": [
            (_rng.randrange(40), _rng.randrange(40)) for _ in range(size)
        ]
        for size in range(30, 70, 5)
    },
}
EDGES = [
    (100 * n + src, 100 * n + dst)
    for n, subgraph in enumerate(GRAPH_CASES.values())
    for src, dst in subgraph
]
SOURCE_NODES = {src for src, _ in EDGES}


def reference_hop_counts(start, edges):
    """Return the minimum hop count (at least one) to each node reachable from ``start``."""
    successors = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
    hops, frontier, distance = {}, {start}, 0
    while frontier:
        distance += 1
        frontier = {dst for src in frontier for dst in successors[src]} - hops.keys()
        hops |= dict.fromkeys(frontier, distance)
    return hops


@pytest.fixture(scope="module")
def links(spark):
    return make_df(
        spark,
        "src long, dst long, number int",
        [(*edge, edge_id) for edge_id, edge in enumerate(EDGES)],
    )


@pytest.fixture(scope="module")
def shortest_paths():
    return [
        (src, dst, hops)
        for src in SOURCE_NODES
        for dst, hops in reference_hop_counts(src, EDGES).items()
    ]


def test_reachable_pairs_match_bfs(links, shortest_paths):
    assert Counter(collect_rows(find_reachable_pairs(links))) == Counter(shortest_paths)


def test_reachable_sinks_match_bfs(links, shortest_paths):
    assert Counter(collect_rows(find_reachable_sinks(links))) == Counter(
        path for path in shortest_paths if path[1] not in SOURCE_NODES
    )


def test_connected_components_match_bfs(links):
    members = defaultdict(list)
    for node, component in (
        connected_components(links).select("node", "component").collect()
    ):
        members[component].append(node)
    undirected_edges = [
        pair for src, dst in EDGES if src != dst for pair in ((src, dst), (dst, src))
    ]
    expected = {
        tuple(sorted(reference_hop_counts(node, undirected_edges)))
        for node, _ in undirected_edges
    }
    assert sorted(tuple(sorted(nodes)) for nodes in members.values()) == sorted(
        expected
    )


def test_downstream_edge_aggregates_match_bfs(links):
    expected = []
    for edge_id, (src, dst) in enumerate(EDGES):
        nodes = {dst, *reference_hop_counts(dst, EDGES)}
        reachable_ids = {edge_id} | {
            other_id
            for other_id, (other_src, _) in enumerate(EDGES)
            if other_src in nodes
        }
        expected.append((src, dst, edge_id, len(reachable_ids), max(reachable_ids)))
    assert Counter(
        collect_rows(aggregate_downstream_edges(links, "number"))
    ) == Counter(expected)


def test_empty_graph_returns_empty_results(links):
    empty_df = links.filter("src < 0")
    results = (
        find_reachable_sinks(empty_df),
        connected_components(empty_df),
        aggregate_downstream_edges(empty_df, "number"),
    )
    assert all(result.isEmpty() for result in results)


def test_long_chain_ending_in_branch_keeps_intermediate_size_linear(spark):
    chain = [(node, node + 1) for node in range(1000)] + [
        (999, 2000),
        (1000, 3000),
        (2000, 3000),
    ]
    with intermediate_sizes() as sizes:
        result_df = aggregate_downstream_edges(
            make_df(spark, "src long, dst long", chain).selectExpr("*", "0 AS value"),
            "value",
        )
    assert result_df.filter("src = 0").first().links_reached == len(chain)
    assert max(sizes) <= len(chain)


@pytest.mark.parametrize("width", [2, 3])
def test_sinks_of_branching_chain_use_linear_state_and_log_iterations_and_clean_up_intermediates(
    spark, width
):
    edges = [
        (node, node + step)
        for node in range(600)
        for step in range(1, width + 1)
        if node + step <= 600
    ]
    tables_before = len(list_folder(spark, get_shared_folder(spark)))
    with intermediate_sizes() as sizes:
        rows = collect_rows(
            find_reachable_sinks(make_df(spark, "src long, dst long", edges))
        )
    assert sorted(rows) == [
        (node, 600, math.ceil((600 - node) / width)) for node in range(600)
    ]
    assert (
        max(sizes) <= 3 * (len(edges) + len(rows))
        and len(sizes) <= 2 * math.log2(600) + 6
    )
    assert (
        len(list_folder(spark, get_shared_folder(spark))) - tables_before
        <= 3
        < len(sizes)
    )


def test_downstream_edges_of_branching_chain_use_one_row_per_reachable_pair_and_log_iterations(
    spark,
):
    edges = [(node, node + step) for node in range(300) for step in (1, 2)]
    with intermediate_sizes() as sizes:
        result_df = aggregate_downstream_edges(
            make_df(spark, "src long, dst long", edges).selectExpr("*", "0 AS value"),
            "value",
        )
    assert all(
        row.links_reached == 1 + 2 * max(300 - row.dst, 0)
        for row in result_df.collect()
    )
    assert max(sizes) == math.comb(300, 2) and len(sizes) <= 2 * math.log2(300) + 6
