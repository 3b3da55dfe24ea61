"""Exact reachability counts for every node, without materializing the transitive closure.

An unbranched chain or cycle of n nodes has about n * n connected pairs. It is contracted to its head, only heads are
searched, and the other members' counts are derived from the head's counts and their own offsets.
The contracted graph is searched in path segments shared by many nodes; see :mod:`feedtrace.operators.legs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from feedtrace.operators.graph import (
    PathMetric,
    explode_endpoints,
    propagate_values,
    count_two_hop_walks,
)
from feedtrace.operators.legs import TieredReachabilitySearch
from feedtrace.operators.skew import lookup_join, with_running_totals
from feedtrace.workspace import materialize

_CHAIN_OFFSET_METRIC = PathMetric(
    F.min,
    "struct(1 AS hops)",
    lambda path, edge: path.withField("hops", path["hops"] + edge["hops"]),
)


def _with_chain_offsets(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``head`` of each node's chain and its ``offset`` from that head. A branching node is its own chain.

    The head is the member with no predecessor in the chain or, in a cycle, the one with the smallest ID.
    """
    unbranched = count_two_hop_walks(edges).filter("walks = 1").select("node")
    chain_edges = materialize(
        edges.join(unbranched.toDF("src"), "src", "semi").join(
            unbranched.toDF("dst"), "dst", "semi"
        )
    )
    initial_position = expr(
        "struct(bool_or(NOT leaves) AS is_fed, node AS head, 0 AS hops) AS place"
    )
    seeds = explode_endpoints(chain_edges).groupBy("node").agg(initial_position)
    return nodes.join(
        propagate_values(seeds, chain_edges, place=_CHAIN_OFFSET_METRIC), "node", "left"
    ).selectExpr(
        "node",
        "group",
        "coalesce(place.head, node) AS head",
        "zeroifnull(place.hops) AS offset",
    )


def count_reachable_nodes(
    nodes: DataFrame, edges: DataFrame, hub_threshold: int = 64
) -> DataFrame:
    """Count the ``nodes`` and ``groups`` reachable from each ``source``, including its own, and compute ``max_hops``.

    ``nodes`` must have a non-negative ``node`` and a ``group``. A node with at most ``hub_threshold`` walks through it
    is never treated as a hub; this threshold doesn't affect the result.
    """
    edges = materialize(edges.filter("src <> dst"))
    # Give groups negative IDs that can't collide with node IDs, so both can be searched as items.
    group_ids = nodes.groupBy("group").agg((-1 - F.min("node")).alias("id"))
    members = materialize(
        _with_chain_offsets(
            lookup_join(nodes, group_ids, ["group"]).selectExpr("node", "id AS group"),
            edges,
        )
    )
    chain_sizes = members.groupBy(col("head").alias("node")).agg(
        (F.max("offset") + 1).alias("size")
    )
    groups = members.groupBy(col("head").alias("node"), "group").agg(
        F.max("offset").alias("last")
    )
    edges_to_heads = edges.join(
        members.filter("offset = 0").selectExpr("node AS dst"), "dst", "semi"
    )
    contracted = materialize(
        edges_to_heads.join(members, expr("src = node")).selectExpr(
            "head AS src", "dst", "offset + 1 AS length"
        )
    )
    node_items = chain_sizes.selectExpr("node", "node AS item", "size").union(
        groups.selectExpr("node", "group", "0")
    )
    search = TieredReachabilitySearch(
        materialize(node_items), contracted, hub_threshold
    )

    # A member reaches everything its head does except the preceding members, unless a cycle leads back to them.
    chains = contracted.filter("length > 1").selectExpr("src AS head", "dst AS next")
    incoming_edges = contracted.toDF("item", "source", "length").join(
        chains.toDF("source", "next"), "source", "semi"
    )
    cycles = search.with_hops(incoming_edges).selectExpr(
        "source", "hops + length AS cycle"
    )
    head_totals = search.totals().join(cycles, "source", "left")
    # After its last member in a chain, a group is unreachable unless it also occurs downstream of the chain.
    chain_groups = groups.toDF("head", "item", "offset").join(
        chains.toDF("head", "source"), "head"
    )
    unreachable_groups = chain_groups.join(
        search.with_hops(chain_groups), ["head", "item"], "anti"
    )
    decrements = unreachable_groups.selectExpr("head", "offset", "1 AS loss")
    member_decrements = materialize(
        members.join(decrements, ["head", "offset"], "left").fillna(0, "loss")
    )
    running_totals = with_running_totals(
        member_decrements, ["head"], ["offset"], losses=col("loss")
    )
    return lookup_join(
        running_totals, head_totals.withColumnRenamed("source", "head"), ["head"]
    ).selectExpr(
        "node AS source",
        "size - IF(cycle IS NULL, offset, 0) AS nodes",
        "marks - (losses - loss) AS groups",
        "greatest(max_hops - offset, cycle - 1) AS max_hops",
    )
