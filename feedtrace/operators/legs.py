"""Shortest paths from every node of a graph, stored as a few shared segments per node instead of one row per pair.

The search runs in tiers. Each tier has *transit nodes*: the graph's hubs, and the nodes where edges cross from one
cluster into another. A segment (the ``leg`` column) covers all paths from its start nodes up to the transit nodes.
Segments that reach the same transit nodes at the same relative distances merge into one segment of the next tier. That
tier is an overlay graph of the transit nodes, connected by their shortest paths, and selects its own transit nodes from
them. Each tier is a fraction of the size of the previous one, so there are O(log n) tiers.

If the graph has small cuts, as in ladders, layered pipelines and around hubs, a tier stores O(n) rows. Otherwise,
segments rarely merge and the row count approaches the number of connected pairs. The choice of transit nodes never
affects the result.
"""

from __future__ import annotations

from functools import reduce
from itertools import count
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count_if,
    expr,
    least,
    lit,
    percentile_approx,
    struct,
    zeroifnull,
)

from feedtrace.functions.arrays import make_struct
from feedtrace.operators.components import find_cluster_entry_nodes
from feedtrace.operators.graph import PathMetric, explode_endpoints, propagate_values
from feedtrace.operators.skew import lookup_join, with_row_number
from feedtrace.workspace import Snapshot, materialize

_SHORTEST_PATH = PathMetric(F.min, "length", add)
# Clusters grow until there is at most one entry node per this many nodes.
_NODES_PER_TRANSIT_NODE = 6
# A hub's walk count must exceed its tier's median by this factor.
_HUB_FACTOR = 16
# With at most this many segments, each searches the whole remaining graph, without further transit nodes.
_FINAL_TIER_SEGMENTS = 16


def _select_transit_nodes(
    starts: DataFrame, edges: DataFrame, node_items: DataFrame, hub_threshold: int
) -> DataFrame:
    """Select the nodes where a tier's segments end: hubs and cluster entry nodes.

    A node's walk count is its number of starts and incoming edges times its number of outgoing edges and items.
    """
    endpoints = explode_endpoints(edges).select("node", "leaves")
    endpoints = endpoints.union(starts.selectExpr("node", "false")).union(
        node_items.selectExpr("node", "true")
    )
    walk_counts = endpoints.groupBy("node").agg(
        expr("double(count_if(leaves)) * count_if(NOT leaves) AS walks")
    )
    nodes = Snapshot(walk_counts, median=zeroifnull(percentile_approx("walks", 0.5)))
    hubs = nodes.rows.filter(
        col("walks") > max(hub_threshold, _HUB_FACTOR * nodes.totals["median"])
    ).select("node")
    non_hub_edges = edges.join(hubs.toDF("src"), "src", "anti").join(
        hubs.toDF("dst"), "dst", "anti"
    )
    return materialize(
        hubs.union(
            find_cluster_entry_nodes(
                non_hub_edges, nodes.count // _NODES_PER_TRANSIT_NODE
            )
        )
    )


def _link_next_searches(arrivals: DataFrame) -> Snapshot:
    """Map each ``search`` that reached transit nodes to the ``next`` search it merges into.

    ``lead`` is the hop count to its nearest transit node.
    """
    min_hops = arrivals.groupBy("search").agg(F.min("hops").alias("lead"))
    # Merge searches with the same 128-bit digest of their transit nodes and relative distances.
    digest = struct(
        *(bit_xor(expr(f"xxhash64({seed}, node, hops - lead)")) for seed in range(2))
    )
    digests = (
        lookup_join(arrivals, min_hops, ["search"])
        .groupBy("search", "lead")
        .agg(digest.alias("digest"))
    )
    joined = lookup_join(
        digests,
        digests.groupBy("digest").agg(F.min("search").alias("next")),
        ["digest"],
    )
    return Snapshot(joined.drop("digest"), legs=count_if(expr("search = next")))


def _segment_key(tier: int, search_col: str) -> Column:
    return make_struct(tier=lit(tier), search=col(search_col))


class TieredReachabilitySearch:
    """Reachability index for every node of a graph whose ``edges`` are weighted by ``length``.

    ``node_items`` lists the items at each ``node``, including the node itself. An ``item`` with a positive ``size``
    represents a chain of that many nodes. An item of size 0 is a marker that any number of nodes may share.
    """

    def __init__(self, node_items: DataFrame, edges: DataFrame, hub_threshold: int):
        sources = node_items.filter("item = node").selectExpr(
            "node AS search", "node", "0 AS hops"
        )
        self._links: list[DataFrame] = []
        self._found = reduce(
            DataFrame.union, self._search(sources, edges, node_items, hub_threshold)
        )

        # Transitive closure of the links: each segment, all its downstream segments, and the hops to their starts.
        self_links = sources.select(
            _segment_key(0, "search").alias("leg"),
            _segment_key(0, "search").alias("later"),
            lit(0).alias("lead"),
        )
        closures = [self_links.limit(0)]
        for links in reversed(self._links):
            indirect_links = lookup_join(
                links, closures[-1].toDF("next", "later", "more"), ["next"]
            )
            closures.append(
                materialize(
                    indirect_links.selectExpr(
                        "leg", "later", "lead + more AS lead"
                    ).union(links)
                )
            )
        self._ahead = reduce(DataFrame.union, closures)
        self._itineraries = self_links.union(closures[-1]).selectExpr(
            "leg.search AS source", "later AS leg", "lead"
        )

    def _search(
        self,
        starts: DataFrame,
        edges: DataFrame,
        node_items: DataFrame,
        hub_threshold: int,
    ) -> list[DataFrame]:
        """Return one DataFrame per tier with the items each segment reaches and its minimum ``hops`` to them.

        Each tier also searches from every transit node to build the edges and node items of the next tier.
        """
        node_items = node_items.withColumn("depth", lit(0))
        tiers = []
        is_last = False
        for tier in count():
            transit_nodes = (
                starts.select("node").limit(0)
                if is_last
                else _select_transit_nodes(starts, edges, node_items, hub_threshold)
            )
            transit_edges, local_edges = (
                lookup_join(edges, transit_nodes.toDF("src"), ["src"], how)
                for how in ("semi", "anti")
            )
            seeds = starts.withColumn("is_leg", lit(True)).union(
                transit_edges.selectExpr("src", "dst", "length", "false")
            )
            transit_flags = transit_nodes.withColumn("at_gate", lit(True))
            reached = materialize(
                lookup_join(
                    propagate_values(seeds, local_edges, hops=_SHORTEST_PATH),
                    transit_flags,
                    ["node"],
                    "left",
                )
            )
            local_nodes = reached.filter("at_gate IS NULL").select(*seeds.columns)
            items = lookup_join(
                local_nodes.union(
                    transit_nodes.selectExpr("node", "node", "0", "false")
                ),
                node_items,
                ["node"],
            )
            by_item = items.groupBy("is_leg", "search", "item", "size")
            item_hops = materialize(by_item.agg(expr("min(hops + depth) AS hops")))
            tiers.append(
                item_hops.filter("is_leg").select(
                    _segment_key(tier, "search").alias("leg"), "item", "size", "hops"
                )
            )

            arrivals = reached.filter("at_gate AND is_leg")
            if is_last or not (next_searches := _link_next_searches(arrivals)).count:
                return tiers
            links = next_searches.rows.select(
                _segment_key(tier, "search"), _segment_key(tier + 1, "next"), "lead"
            )
            self._links.append(links.toDF("leg", "next", "lead"))
            starts = lookup_join(
                arrivals, next_searches.rows.filter("search = next"), ["search"]
            )
            starts = starts.selectExpr("search", "node", "hops - lead AS hops")
            edges = reached.filter("at_gate AND NOT is_leg").selectExpr(
                "search src", "node dst", "hops length"
            )
            node_items = item_hops.filter("NOT is_leg").selectExpr(
                "search AS node", "item", "size", "hops AS depth"
            )
            is_last = next_searches.totals["legs"] <= _FINAL_TIER_SEGMENTS

    def with_hops(self, pairs: DataFrame) -> DataFrame:
        """Keep the rows whose ``item`` is reachable from their ``source``, and add the minimum ``hops``."""
        reachable = lookup_join(
            lookup_join(pairs, self._itineraries, ["source"]),
            self._found,
            ["leg", "item"],
        )
        return reachable.groupBy(*pairs.columns).agg(expr("min(lead + hops) AS hops"))

    def _farthest(
        self,
        distances: DataFrame,
        segment_counts: DataFrame,
        limits: DataFrame,
        tier: int,
    ) -> DataFrame:
        """Return at least the ``count`` farthest items reachable from each segment of a tier.

        ``far`` is the distance to an item's last node. An item that a segment shares with downstream segments may be
        closer than they report, so one extra candidate is requested from them per shared item.
        """
        tier_items = distances.filter(f"leg.tier = {tier} AND size > 0").selectExpr(
            "leg", "item", "hops + size - 1 AS far"
        )
        if tier == len(self._links):
            return tier_items
        requests = (
            self._links[tier].join(limits, "leg").join(segment_counts, "leg", "left")
        )
        requests = materialize(
            requests.selectExpr(
                "leg", "next", "lead", "count + zeroifnull(shared) AS count"
            )
        )
        next_limits = requests.groupBy(col("next").alias("leg")).agg(
            F.max("count").alias("count")
        )
        downstream_items = self._farthest(
            distances, segment_counts, next_limits, tier + 1
        ).selectExpr("leg AS next", "item", "-far AS nearness")
        ranked = with_row_number(
            downstream_items, ["next"], ["nearness", "item"], "rank"
        )
        top_items = lookup_join(
            requests.selectExpr("*", "explode(sequence(1L, count)) AS rank"),
            ranked,
            ["next", "rank"],
        )
        candidates = tier_items.union(
            top_items.selectExpr("leg", "item", "lead - nearness")
        )
        return candidates.groupBy("leg", "item").agg(F.min("far").alias("far"))

    def totals(self) -> DataFrame:
        """Return the total reachable ``size``, marker count (``marks``) and ``max_hops`` for each ``source``.

        An item reached by several of a source's segments is counted only in the last one.
        """
        downstream_items = self._found.selectExpr(
            "leg AS later", "item", "hops AS beyond"
        )
        duplicates = lookup_join(
            lookup_join(self._found, self._ahead, ["leg"]),
            downstream_items,
            ["later", "item"],
        )
        duplicates = duplicates.groupBy("leg", "item").agg(
            expr("min(lead + beyond) AS again")
        )
        distances = self._found.join(duplicates, ["leg", "item"], "left").withColumn(
            "hops", least("hops", "again")
        )
        distances = materialize(distances)
        count_exprs = (
            "sum(IF(again IS NULL, size, 0)) AS size",
            "count_if(again IS NULL AND size = 0) AS marks",
        )
        shared_count = expr("count_if(again IS NOT NULL AND size > 0) AS shared")
        segment_counts = materialize(
            distances.groupBy("leg").agg(*map(expr, count_exprs), shared_count)
        )

        limits = self._itineraries.filter("leg.tier = 0").selectExpr(
            "leg", "1L AS count"
        )
        farthest = self._farthest(distances, segment_counts, limits, 0).groupBy(
            col("leg.search").alias("source")
        )
        sums = lookup_join(self._itineraries, segment_counts, ["leg"]).groupBy("source")
        sums = sums.agg(F.sum("size").alias("size"), F.sum("marks").alias("marks"))
        return sums.join(farthest.agg(F.max("far").alias("max_hops")), "source")
