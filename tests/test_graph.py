"""Compare the graph algorithms with brute-force results on worst-case graph topologies."""

from __future__ import annotations

from collections import defaultdict
from functools import cache
from itertools import count, islice, pairwise
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit

from feedtrace.operators import components, graph
from feedtrace.operators.reach import count_reachable_nodes
from feedtrace.workspace import Snapshot
from tests.support import assert_rows_equal, collect_rows

_random = Random(17)


def make_hub_edges(hub: int, degree: int) -> list[tuple]:
    """Return edges into ``hub`` from the preceding ``degree`` nodes and out of it to the next ``degree`` nodes."""
    return [
        edge for n in range(1, degree + 1) for edge in [(hub - n, hub), (hub, hub + n)]
    ]


def disjoint_union(*subgraphs: list[tuple]) -> list[tuple]:
    """Combine subgraphs into one graph, offsetting their node IDs so they do not overlap."""
    edges, offset = [], 0
    for subgraph in subgraphs:
        edges += [(src + offset, dst + offset) for src, dst in subgraph]
        offset += max(map(max, subgraph)) + 1
    return edges


LONG_CHAIN = list(pairwise(_random.sample(range(300), 300)))
HUB_BEFORE_A_CHAIN = [*make_hub_edges(100, 100), *pairwise(range(200, 300))]
LONG_CYCLE_WITH_TAILS = [(node, (node + 1) % 70) for node in range(70)] + [
    (70, 3),
    (40, 71),
    (71, 72),
]
CHAIN_OF_CYCLES = [
    edge for n in range(0, 40, 2) for edge in [(n, n + 1), (n + 1, n), (n, n + 2)]
]
CYCLE_THROUGH_HUBS = [
    *make_hub_edges(100, 100),
    *make_hub_edges(300, 100),
    *make_hub_edges(500, 100),
    (599, 201),
]
RANDOM_EDGES = [(_random.randrange(150), _random.randrange(150)) for _ in range(210)]

GRAPHS = {
    "no edges": [(0, 0)],
    "acyclic": disjoint_union(LONG_CHAIN, HUB_BEFORE_A_CHAIN),
    "cyclic": disjoint_union(
        LONG_CYCLE_WITH_TAILS, CHAIN_OF_CYCLES, CYCLE_THROUGH_HUBS, RANDOM_EDGES
    ),
}


def compute_distances(edges: list[tuple], source: int) -> dict[int, int]:
    successors = defaultdict(list)
    for src, dst in edges:
        successors[src].append(dst)
    distances, queue = {source: 0}, [source]
    for node in queue:
        for successor in successors[node]:
            if successor not in distances:
                distances[successor] = distances[node] + 1
                queue.append(successor)
    return distances


def collect_node_groups(labelled_df) -> set[frozenset]:
    groups = labelled_df.groupBy("label").agg(collect_list("node").alias("nodes"))
    return {frozenset(row["nodes"]) for row in collect_rows(groups)}


class GraphCase:
    """A test graph with one extra isolated node, as DataFrames and with reference results computed in Python."""

    def __init__(self, spark, pairs: list[tuple]):
        self.pairs = sorted(set(pairs))
        self.ids = range(max(map(max, pairs)) + 2)
        self.nodes = spark.range(len(self.ids)).toDF("node")
        self.edges = spark.createDataFrame(self.pairs, "src long, dst long")
        self.reach = {node: compute_distances(self.pairs, node) for node in self.ids}
        sccs = (
            frozenset(other for other in self.reach[node] if node in self.reach[other])
            for node in self.ids
        )
        self.loops = {scc for scc in sccs if len(scc) > 1}


@pytest.fixture(autouse=True)
def small_hubs_are_costly(monkeypatch):
    """Lower the row threshold so small test graphs trigger the hub handling used for large graphs."""
    monkeypatch.setattr(graph, "_FREE_ROWS", 1)


@pytest.fixture(params=GRAPHS)
def example(request, spark) -> GraphCase:
    return GraphCase(spark, GRAPHS[request.param])


def test_min_hops(example):
    seeds = example.nodes.withColumns({"source": col("node"), "hops": lit(0)})
    expected = [
        (node, source, hops)
        for source, distances in example.reach.items()
        for node, hops in distances.items()
    ]
    assert_rows_equal(
        graph.propagate_values(seeds, example.edges, hops=graph.MIN_HOPS), expected
    )


def test_iteration_count_is_bounded_on_long_chain_with_hub(spark):
    edges = spark.createDataFrame(
        [*make_hub_edges(500, 500), *pairwise(range(1000, 1500))], "src long, dst long"
    )
    with patch.object(graph, "_advance", wraps=graph._advance) as advance_spy:
        reached = graph.propagate_values(
            spark.sql("SELECT 0L node, 0 hops"), edges, hops=graph.MIN_HOPS
        )
    assert reached.agg(F.max("hops")).first()[0] == 501
    assert advance_spy.call_count <= 12


def test_topological_levels(example):
    reachable_from_cycles = {
        node for scc in example.loops for node in example.reach[min(scc)]
    }

    @cache
    def compute_level(node: int) -> int:
        return max(
            [
                compute_level(src) + 1
                for src, dst in example.pairs
                if dst == node != src
            ],
            default=0,
        )

    expected = [
        (node, None if node in reachable_from_cycles else compute_level(node))
        for node in example.ids
    ]
    assert_rows_equal(
        graph.compute_topological_levels(example.nodes, example.edges), expected
    )


def test_connected_components(example):
    undirected = example.pairs + [(dst, src) for src, dst in example.pairs]
    expected = {frozenset(compute_distances(undirected, node)) for node in example.ids}
    assert (
        collect_node_groups(
            components.connected_components(example.nodes, example.edges)
        )
        == expected
    )


def test_strongly_connected_components(example):
    assert (
        collect_node_groups(components.strongly_connected_components(example.edges))
        == example.loops
    )


@pytest.mark.parametrize(
    ("name", "hub_walks"), [("cyclic", 0), ("cyclic", 3), ("acyclic", 64)]
)
def test_reach_counts_are_independent_of_hub_selection(spark, name, hub_walks):
    example = GraphCase(spark, GRAPHS[name])
    nodes = example.nodes.withColumn("group", expr("node div 4"))
    expected = [
        (
            source,
            len(distances),
            len({node // 4 for node in distances}),
            max(distances.values()),
        )
        for source, distances in example.reach.items()
    ]
    assert_rows_equal(count_reachable_nodes(nodes, example.edges, hub_walks), expected)


def stored_rows(monkeypatch) -> list[int]:
    """Patch ``Snapshot`` and return a list that records the row count of each new snapshot."""
    row_counts, original_init = [], Snapshot.__init__

    def init_and_record_count(snapshot, df, **aggregates):
        original_init(snapshot, df, **aggregates)
        row_counts.append(snapshot.count)

    monkeypatch.setattr(Snapshot, "__init__", init_and_record_count)
    return row_counts


def test_reach_counts_on_random_graph_with_subdivided_edges(spark):
    rng, new_ids = Random(3), count(40)
    endpoints = [(rng.randrange(40), rng.randrange(40)) for _ in range(55)]
    example = GraphCase(
        spark,
        [
            e
            for a, b in endpoints
            for e in pairwise([a, *islice(new_ids, rng.randrange(7)), b])
        ],
    )
    expected = [
        (
            source,
            len(distances),
            len({node * node % 61 for node in distances}),
            max(distances.values()),
        )
        for source, distances in example.reach.items()
    ]
    assert_rows_equal(
        count_reachable_nodes(
            example.nodes.withColumn("group", expr("node * node % 61")),
            example.edges,
            4,
        ),
        expected,
    )


def test_reach_counts_use_linear_storage_on_long_chain_and_cycle(spark, monkeypatch):
    size, row_counts = 2000, stored_rows(monkeypatch)
    nodes = spark.range(2 * size).selectExpr("id AS node", "id div 10 AS group")
    pairs = [*pairwise(range(size)), *pairwise([*range(size, 2 * size), size])]
    edges = spark.createDataFrame(pairs, "src long, dst long")
    expected_chain = [
        (node, size - node, size // 10 - node // 10, size - 1 - node)
        for node in range(size)
    ]
    expected_cycle = [
        (node, size, size // 10, size - 1) for node in range(size, 2 * size)
    ]
    assert_rows_equal(
        count_reachable_nodes(nodes, edges), expected_chain + expected_cycle
    )
    assert max(row_counts) <= 2 * size and sum(row_counts) <= 60 * size


def test_reach_counts_use_linear_storage_on_long_ladder_graph(spark, monkeypatch):
    size, row_counts = 3000, stored_rows(monkeypatch)
    nodes = spark.range(size).selectExpr("id AS node", "id div 10 AS group")
    edges = nodes.selectExpr(
        "node AS src", "explode(array(node + 1, node + 2)) AS dst"
    ).filter(col("dst") < size)
    expected = [
        (node, size - node, size // 10 - node // 10, (size - node) // 2)
        for node in range(size)
    ]
    assert_rows_equal(count_reachable_nodes(nodes, edges), expected)
    # For comparison, the full transitive closure averages 1,500 pairs per node.
    assert max(row_counts) <= 80 * size and len(row_counts) < 200


def test_reach_counts_on_ladder_graphs_with_cycles_shortcuts_and_back_edges(spark):
    rng = Random(5)
    ring = [(node, (node + step) % 90) for node in range(90) for step in (1, 3)]
    ladder = [(node, node + 2) for node in range(120)] + [
        (node, node + 1) for node in range(0, 120, 2)
    ]
    layered = [
        (node, node // 9 * 9 + 9 + offset) for node in range(90) for offset in range(9)
    ]
    banded = [
        (node, max(node + rng.randint(-2, 6), 0))
        for node in range(200)
        for _ in range(2)
    ]
    banded += [(rng.randrange(200), rng.randrange(200)) for _ in range(5)]
    example = GraphCase(spark, disjoint_union(ring, ladder, layered, banded))
    expected = [
        (
            source,
            len(distances),
            len({node * node % 97 for node in distances}),
            max(distances.values()),
        )
        for source, distances in example.reach.items()
    ]
    assert_rows_equal(
        count_reachable_nodes(
            example.nodes.withColumn("group", expr("node * node % 97")), example.edges
        ),
        expected,
    )


def test_deep_chain_does_not_rewrite_shallow_subgraph_every_iteration(
    spark, monkeypatch
):
    edges = spark.range(5000).selectExpr("id src", "if(id < 100, id + 1, -id) dst")
    row_counts = stored_rows(monkeypatch)
    seeds = edges.filter("src = 0 OR src > 100").selectExpr("src node", "0 hops")
    assert graph.propagate_values(seeds, edges, hops=graph.MIN_HOPS).agg(
        F.count("*"), F.max("hops")
    ).first() == (9900, 101)
    assert sum(row_count > 1000 for row_count in row_counts) == 2
