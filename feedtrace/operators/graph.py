"""Graph traversals implemented as iterative joins and aggregations, for graphs of any depth.

Node ids are longs and ``edges`` has ``src`` and ``dst`` columns. Each iteration is checkpointed to shared storage, so
query plans stay short and losing an executor costs at most the current iteration. Only a few counts per iteration are
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import accumulate
from operator import add, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    try_add,
    when,
)

from feedtrace.operators.skew import lookup_join
from feedtrace.workspace import Snapshot, materialize, run_concurrently

# Row budget for the path-doubling self-join, per original edge.
_MAX_EDGE_GROWTH_FACTOR = 8
# Minimum row budget: a join of this size is cheap in any graph.
_FREE_ROWS = 250_000
# Finalized values are split off from the active state each time the shortcut count shrinks by this factor.
_SHRINK_FACTOR = 4


class NodeIndex:
    """Assigns ids to the distinct rows of ``keys_df``. If ``ordered``, ids follow key order, which requires a sort."""

    def __init__(self, keys_df: DataFrame, ordered: bool):
        distinct_keys = (
            keys_df.distinct().orderBy(*keys_df.columns)
            if ordered
            else keys_df.distinct()
        )
        self.nodes = materialize(
            distinct_keys.withColumn("node", monotonically_increasing_id())
        )

    def encode(self, df: DataFrame, key_cols: Sequence[str], node: str) -> DataFrame:
        """Replace ``key_cols`` with the id column ``node``, dropping rows that aren't in the index."""
        return lookup_join(df, self.nodes.toDF(*key_cols, node), key_cols).drop(
            *key_cols
        )

    def decode(self, df: DataFrame, node: str, key_cols: Sequence[str]) -> DataFrame:
        """Replace the id column ``node`` with ``key_cols``."""
        return lookup_join(df, self.nodes.toDF(*key_cols, node), [node]).drop(node)


@dataclass(frozen=True)
class PathMetric:
    """A value propagated along edges.

    ``best`` is the aggregate that selects among a node's incoming values. ``weight`` is a SQL expression for the weight
    of one edge, and ``extend`` combines a weight with a value or with the weight of the preceding walk. If both are
    omitted, the value is propagated unchanged.
    """

    best: Callable[[Column], Column]
    weight: str | None = None
    extend: Callable[[Column, Column], Column] | None = None


MIN_HOPS = PathMetric(F.min, "1", add)
# Walk lengths grow without bound around a cycle. They are never used, but they must not overflow.
_MAX_HOPS = PathMetric(
    F.max, "1", lambda hops, extra_hops: coalesce(try_add(hops, extra_hops), hops)
)


def explode_endpoints(edges: DataFrame) -> DataFrame:
    """Return one row per edge endpoint: ``node``, the ``other`` endpoint, and ``leaves`` (true for outgoing edges)."""
    return edges.selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (node, other, leaves)"
    )


def count_two_hop_walks(edges: DataFrame) -> DataFrame:
    """Count the two-hop ``walks`` through each ``node``, and flag nodes with incoming edges as ``is_fed``."""
    walk_count = expr("double(count_if(leaves)) * count_if(NOT leaves) AS walks")
    return (
        explode_endpoints(edges)
        .groupBy("node")
        .agg(walk_count, expr("count_if(NOT leaves) > 0 AS is_fed"))
    )


class _ShortcutEdges:
    """Shortcut edges that each represent a walk, with that walk's weights in ``<measure>_weight``.

    Path doubling self-joins the edges, so a chain of a thousand datasets is traversed in ten iterations. Joining through
    a hub would produce the cross product of its incoming and outgoing edges. The most expensive nodes are therefore
    excluded until the join fits a row budget, and their outgoing shortcuts are carried over unchanged.
    """

    def __init__(
        self,
        edges: DataFrame,
        weighted_measures: Mapping[str, PathMetric],
        row_budget: int | None = None,
    ):
        self.stored = Snapshot(edges)
        self._weighted = weighted_measures
        self._budget = row_budget or max(
            _MAX_EDGE_GROWTH_FACTOR * self.stored.count, _FREE_ROWS
        )

    @cached_property
    def _node_sizes(self) -> list[Row]:
        """A histogram of nodes by two-hop walk count, with one bucket per power of two."""
        buckets = count_two_hop_walks(self.stored.rows).groupBy(
            expr("ceil(log2(walks + 1))")
        )
        agg_exprs = [
            "sum(walks) AS cost",
            "max(walks) AS most",
            "count_if(is_fed) AS fed",
        ]
        return sorted(buckets.agg(*map(expr, agg_exprs)).collect())

    @property
    def fed_nodes(self) -> int:
        return sum(bucket.fed for bucket in self._node_sizes)

    def _hubs(self) -> DataFrame | None:
        """Return the nodes that don't fit the row budget as a ``src`` column, or ``None`` if all nodes fit."""
        cumulative_costs = accumulate(bucket.cost for bucket in self._node_sizes)
        sizes_in_budget = [
            bucket.most
            for bucket, cost in zip(self._node_sizes, cumulative_costs)
            if cost <= self._budget
        ]
        if len(sizes_in_budget) == len(self._node_sizes):
            return None
        is_hub = col("walks") > max(sizes_in_budget, default=0)
        return (
            count_two_hop_walks(self.stored.rows)
            .filter(is_hub)
            .selectExpr("node AS src")
        )

    @classmethod
    def of(cls, edges: DataFrame, measures: Mapping[str, PathMetric]) -> _ShortcutEdges:
        weighted_measures = {
            f"{name}_weight": measure
            for name, measure in measures.items()
            if measure.weight
        }
        weights = [
            f"{measure.weight} AS {name}" for name, measure in weighted_measures.items()
        ]
        return cls(
            edges.filter("src <> dst").selectExpr("src", "dst", *weights),
            weighted_measures,
        )

    def doubled(self) -> _ShortcutEdges | None:
        """Run one path-doubling step, or return ``None`` if there are no two-hop walks.

        The new shortcuts cover every walk over the current ones, except for at most its first edge.
        """
        if not any(bucket.cost for bucket in self._node_sizes):
            return None
        edges, hubs = self.stored.rows, self._hubs()
        non_hub_edges = (
            edges if hubs is None else lookup_join(edges, hubs, ["src"], "anti")
        )
        weights = [
            measure.extend(col(f"a.{name}"), col(f"b.{name}"))
            for name, measure in self._weighted.items()
        ]
        joined = edges.alias("a").join(non_hub_edges.alias("b"), expr("a.dst = b.src"))
        walks = joined.select("a.src", "b.dst", *weights).toDF(*edges.columns)
        if hubs is not None:
            walks = walks.unionByName(lookup_join(edges, hubs, ["src"], "semi"))
        best_weights = [
            measure.best(col(name)).alias(name)
            for name, measure in self._weighted.items()
        ]
        deduplicated = (
            walks.groupBy("src", "dst").agg(*best_weights)
            if best_weights
            else walks.distinct()
        )
        return _ShortcutEdges(deduplicated, self._weighted, self._budget)

    def fed(self) -> DataFrame:
        return self.stored.rows.select(col("dst").alias("node")).distinct()


def _advance(
    state: DataFrame, strides: DataFrame, measures: Mapping[str, PathMetric]
) -> Snapshot:
    """Propagate values along one shortcut edge and return the new state with a count of ``changed`` rows."""
    group_cols = [name for name in state.columns if name not in {"node", *measures}]
    propagated_values = [
        (
            measure.extend(col(name), col(f"{name}_weight"))
            if measure.weight
            else col(name)
        ).alias(name)
        for name, measure in measures.items()
    ]
    messages = state.join(strides, expr("node = src")).select(
        col("dst").alias("node"), *group_cols, *propagated_values
    )
    best_values = {name: measure.best(col(name)) for name, measure in measures.items()}
    previous_values = {
        name: measure.best(when(col("is_held"), col(name)))
        for name, measure in measures.items()
    }
    changed = reduce(
        or_, (~best_values[name].eqNullSafe(previous_values[name]) for name in measures)
    )
    next_state = (
        state.withColumn("is_held", lit(True))
        .unionByName(messages, allowMissingColumns=True)
        .groupBy("node", *group_cols)
        .agg(
            *(value.alias(name) for name, value in best_values.items()),
            changed.alias("changed"),
        )
    )
    return Snapshot(next_state, changed=count_if("changed"))


class _IterationState(NamedTuple):
    """The result of an iteration: all ``values``, whether any ``changed``, and any remaining shortcuts (``strides``)."""

    values: DataFrame
    changed: bool
    strides: _ShortcutEdges | None


def _iterate_propagation(
    seeds: DataFrame, edges: DataFrame, measures: Mapping[str, PathMetric]
) -> Iterator[_IterationState]:
    """Yield the state after each iteration of a traversal.

    Invariant: propagating an iteration's values along its shortcuts equals propagating the seeds along the edges.

    Values at nodes with no remaining incident shortcuts are final. Each time the shortcut count shrinks by
    ``_SHRINK_FACTOR``, these values are split off from the active state, so that one deep chain doesn't force every
    iteration to rewrite all of an otherwise shallow graph.
    """
    shortcuts = _ShortcutEdges.of(edges, measures)
    state = seeds
    finalized = []
    stale_snapshots = []
    count_at_last_prune = shortcuts.stored.count
    while shortcuts:
        edge_snapshot = shortcuts.stored
        if edge_snapshot.count * _SHRINK_FACTOR < count_at_last_prune:
            active_nodes = (
                explode_endpoints(edge_snapshot.rows).select("node").distinct()
            )
            finalized.append(state.join(active_nodes, "node", "anti"))
            state = state.join(active_nodes, "node", "semi")
            stale_snapshots = []
            count_at_last_prune = edge_snapshot.count
        else:
            stale_snapshots.append(edge_snapshot)
        advance = partial(_advance, state, edge_snapshot.rows, measures)
        next_state, shortcuts = run_concurrently(
            edges.sparkSession, advance, shortcuts.doubled
        )
        for snapshot in stale_snapshots:
            snapshot.discard()
        state = next_state.rows.drop("changed")
        stale_snapshots = [next_state]
        yield _IterationState(
            reduce(DataFrame.unionByName, finalized, state),
            bool(next_state.totals["changed"]),
            shortcuts,
        )


def propagate_values(
    seeds: DataFrame, edges: DataFrame, **measures: PathMetric
) -> DataFrame:
    """Return the best value of each measure over all walks from ``seeds``, for each reachable node.

    ``seeds`` has ``node`` and an initial value per measure. Any other columns are propagated unchanged as grouping keys,
    and results are computed separately for each group.
    """
    return next(
        values
        for values, changed, shortcuts in _iterate_propagation(seeds, edges, measures)
        if not (changed and shortcuts)
    )


def compute_topological_levels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node's ``level``: the length of the longest walk ending at it, or null if a cycle makes it unbounded.

    A node's level is final once it has no incoming shortcuts. When an iteration finalizes no more nodes, every remaining
    node has a predecessor among the remaining nodes, so all of them are on or downstream of a cycle.
    """
    seeds = nodes.select("node", lit(0).alias("level"))
    previous_dst_count = None
    for values, _, shortcuts in _iterate_propagation(
        seeds, edges, {"level": _MAX_HOPS}
    ):
        if not shortcuts:
            return values
        if shortcuts.fed_nodes == previous_dst_count:
            flagged = values.join(
                shortcuts.fed().withColumn("is_endless", lit(True)), "node", "left"
            )
            return flagged.select(
                "node", when(col("is_endless").isNull(), col("level")).alias("level")
            )
        previous_dst_count = shortcuts.fed_nodes


def find_nodes_reachable_from_cycles(edges: DataFrame) -> DataFrame:
    """Return the nodes that are on a cycle or reachable from one."""
    shortcuts = _ShortcutEdges.of(edges, {})
    while (
        next_shortcuts := shortcuts.doubled()
    ) and next_shortcuts.fed_nodes < shortcuts.fed_nodes:
        shortcuts.stored.discard()
        shortcuts = next_shortcuts
    return next_shortcuts.fed() if next_shortcuts else shortcuts.fed().limit(0)
