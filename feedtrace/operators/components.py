"""Connected and strongly connected components for the graphs in :mod:`feedtrace.operators.graph`."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from feedtrace.operators.graph import (
    PathMetric,
    find_nodes_reachable_from_cycles,
    explode_endpoints,
    propagate_values,
)
from feedtrace.operators.skew import lookup_join
from feedtrace.workspace import Snapshot, materialize

# Pointer hops per contraction pass. More steps mean fewer passes; the result is the same.
_POINTER_JUMP_STEPS = 3


def _with_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``src_label`` and ``dst_label`` from ``node, label`` rows, dropping edges with an unlabelled endpoint."""
    return edges.join(labels.toDF("src", "src_label"), "src").join(
        labels.toDF("dst", "dst_label"), "dst"
    )


def _compute_contraction_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to a nearby representative (``label``) in its component, shared with other nodes.

    Each node points to its neighbour with the minimum hash. Pointer chains quickly converge on two nodes that point
    to each other, and the smaller of the last two nodes visited becomes the label.
    """
    min_neighbour = min_by("other", xxhash64(lit(seed), "other"))
    pointers = materialize(
        explode_endpoints(edges).groupBy("node").agg(min_neighbour.alias("next"))
    )
    walk = pointers
    for _ in range(_POINTER_JUMP_STEPS):
        walk = walk.select("node", col("next").alias("last")).join(
            pointers.toDF("last", "next"), "last"
        )
    return materialize(walk.select("node", least("last", "next").alias("label")))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each node a ``label`` that uniquely identifies its connected component, ignoring edge direction.

    Each pass contracts neighbouring nodes, as in Boruvka's algorithm with random weights, and keeps the edges
    between the contracted nodes. The graph shrinks by a constant factor per pass, regardless of its diameter.
    """
    label_maps = []
    remaining = Snapshot(edges.select("src", "dst").filter(col("src") != col("dst")))
    while remaining.count:
        label_maps.append(
            _compute_contraction_labels(remaining.rows, seed=len(label_maps))
        )
        cross_edges = _with_endpoint_labels(remaining.rows, label_maps[-1]).filter(
            col("src_label") != col("dst_label")
        )
        contracted = cross_edges.select(
            least("src_label", "dst_label"), greatest("src_label", "dst_label")
        )
        previous = remaining
        remaining = Snapshot(contracted.toDF("src", "dst").distinct())
        previous.discard()

    def compose_label_maps(later_map: DataFrame, earlier_map: DataFrame) -> DataFrame:
        joined = earlier_map.join(later_map.toDF("label", "final"), "label", "left")
        return joined.select("node", coalesce("final", "label").alias("label"))

    # Compose from the last (smallest) mapping to keep the total join cost linear in the size of the graph.
    return reduce(
        compose_label_maps,
        [*reversed(label_maps), nodes.select("node", col("node").alias("label"))],
    )


def find_cluster_entry_nodes(edges: DataFrame, max_entries: int) -> DataFrame:
    """Return the destinations of inter-cluster edges, merging clusters until at most about ``max_entries`` remain."""
    entry_count = approx_count_distinct("node")
    seeds = count()
    remaining = Snapshot(
        edges.filter("src <> dst").selectExpr("src", "dst", "dst AS node"),
        entries=entry_count,
    )
    while remaining.totals["entries"] > max_entries:
        cross_edges = _with_endpoint_labels(
            remaining.rows, _compute_contraction_labels(remaining.rows, next(seeds))
        ).filter("src_label <> dst_label")
        remaining = Snapshot(
            cross_edges.selectExpr(
                "src_label AS src", "dst_label AS dst", "node"
            ).distinct(),
            entries=entry_count,
        )
    return remaining.rows.select("node").distinct()


def _add_reversed_graph(edges: DataFrame) -> DataFrame:
    """Add a reversed copy of the graph with ids ``-1 - node``, so that one run covers both directions."""
    return edges.selectExpr("stack(2, src, dst, -1 - dst, -1 - src) AS (src, dst)")


def _pivot_by_direction(values: DataFrame, value_col: str) -> DataFrame:
    """Pivot to one row per node, with ``forward`` from the original graph and ``backward`` from the reversed one."""
    node = col("node")
    forward = F.max(when(node >= 0, col(value_col)))
    backward = F.max(when(node < 0, col(value_col)))
    return (
        values.groupBy(greatest(node, -1 - node))
        .agg(forward, backward)
        .toDF("node", "forward", "backward")
    )


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Assign a component ``label`` to each node in a strongly connected component of two or more nodes.

    Candidates are limited to nodes that both reach a cycle and are reachable from one. For each, compute the minimum
    hash over its ancestors and over its descendants. If the two match, it shares a component with that hash's node,
    since ids have unique hashes. Edges between nodes with different hash pairs can't be on a cycle, so they are
    dropped and the search repeats on the remaining graph.
    """
    forward = col("forward")
    backward = col("backward")
    candidate_nodes = _pivot_by_direction(
        find_nodes_reachable_from_cycles(_add_reversed_graph(edges)), "node"
    ).dropna()
    candidate_edges = _with_endpoint_labels(
        edges.filter("src <> dst"), candidate_nodes.select("node", "forward")
    )
    remaining = Snapshot(candidate_edges.select("src", "dst"))
    components = [remaining.rows.toDF("node", "label").limit(0)]
    while remaining.count:
        combined_edges = _add_reversed_graph(remaining.rows)
        nodes = explode_endpoints(combined_edges).select("node").distinct()
        seeds = nodes.withColumn("least", expr("xxhash64(greatest(node, -1 - node))"))
        min_hashes = materialize(
            _pivot_by_direction(
                propagate_values(seeds, combined_edges, least=PathMetric(F.min)),
                "least",
            )
        )
        components.append(
            min_hashes.filter(forward == backward).select("node", "forward")
        )
        unassigned = min_hashes.filter(forward != backward).select(
            "node", struct(forward, backward)
        )
        same_label_edges = _with_endpoint_labels(remaining.rows, unassigned).filter(
            col("src_label") == col("dst_label")
        )
        remaining = Snapshot(same_label_edges.select("src", "dst"))
    labels = reduce(DataFrame.union, components)
    return lookup_join(
        labels, labels.groupBy("label").count().filter("count > 1"), ["label"], "semi"
    )


def summarize_components(labels: DataFrame) -> DataFrame:
    """Replace each node's ``label`` with its component's minimum node (``first``) and ``size``."""
    materialized = materialize(labels)
    component_stats = materialized.groupBy("label").agg(
        F.min("node").alias("first"), F.count("*").alias("size")
    )
    return lookup_join(materialized, component_stats, ["label"]).drop("label")
