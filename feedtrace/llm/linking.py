"""Cluster bucketed candidates into connected components of similar texts without enumerating pairs within a component.

Each iteration selects pivots in every bucket, compares them with the bucket's members from other components, and drops
them. A bucket is resolved once its remaining members are in one component. The first iteration uses two pivots per
bucket, which resolves a large near-duplicate cluster in linear time. Later iterations select increasingly many pivots
from outside the bucket's largest component, so buckets of any size converge in a few iterations. Every two members are
eventually compared or connected, so the result is the same as an all-pairs comparison within each bucket.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from feedtrace.operators.components import connected_components
from feedtrace.operators.skew import lookup_join
from feedtrace.workspace import Snapshot, materialize

Comparison = Callable[[Column, Column], Column]

# Growth factor for the pivots per bucket in each iteration. It affects only the number of iterations.
_PIVOT_GROWTH = 256


def find_collision_buckets(entries: DataFrame) -> DataFrame:
    """Materialise the ``bucket, node`` rows of buckets with more than one member, adding the bucket ``size``."""
    bucket_sizes = materialize(
        entries.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    # The build side is small, narrow and never skewed, so use a shuffle hash join to avoid sorting all entries.
    return materialize(entries.join(bucket_sizes.hint("shuffle_hash"), "bucket"))


def _with_pivots(members: DataFrame, quota: int) -> DataFrame:
    """Return the members of unresolved buckets with an ``is_pivot`` flag.

    The pivots are the member with the highest ``company`` (the total size of its buckets, which is highest for the
    original in a cluster of variants), one member sampled by hash, and about ``quota`` members from outside the
    largest component.
    """
    uniform_hash = pmod(xxhash64("node"), lit(2**52)) / 2**52
    component_stats = members.groupBy("bucket", "label").agg(
        count("*").alias("size"),
        F.max(struct("company", "node")).alias("centre"),
        F.min(uniform_hash).alias("least_draw"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max("centre")["node"].alias("centre"),
        F.min("least_draw").alias("least_draw"),
        F.max(struct("size", "label"))["label"].alias("largest"),
        (F.sum("size") - F.max("size")).alias("outsiders"),
    )
    is_sampled = (col("label") != col("largest")) & (
        uniform_hash * col("outsiders") < quota
    )
    is_pivot = (
        (col("node") == col("centre"))
        | (uniform_hash == col("least_draw"))
        | is_sampled
    )
    return lookup_join(
        members, bucket_stats.filter("outsiders > 0"), ["bucket"]
    ).select(*members.columns, is_pivot.alias("is_pivot"))


def _candidate_pairs(members: DataFrame, may_be_similar: Comparison) -> DataFrame:
    """Pair each ``pivot`` with the nodes from other components that share its bucket and pass the sketch prefilter.

    Nodes that share multiple buckets are paired only in the first one, to avoid duplicate pairs.
    """
    needs_comparison = expr(
        "one.label != other.label AND (one.node < other.node OR NOT other.is_pivot)"
    )
    is_first_shared_bucket = ~arrays_overlap(
        "one.earlier_buckets", "other.earlier_buckets"
    )
    return (
        members.alias("other")
        .join(members.filter("is_pivot").alias("one"), "bucket")
        .filter(
            needs_comparison
            & may_be_similar(col("one.sketch"), col("other.sketch"))
            & is_first_shared_bucket
        )
        .selectExpr(
            "one.node AS pivot", "other.node", "one.label AS src", "other.label AS dst"
        )
    )


def _merged(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by ``edges`` and return the updated ``labels``."""
    endpoints = edges.select(explode(array("src", "dst")).alias("node")).distinct()
    relabelled = lookup_join(
        labels,
        connected_components(endpoints, edges).toDF("label", "merged"),
        ["label"],
        "left",
    )
    return materialize(
        relabelled.select("node", coalesce("merged", "label").alias("label"))
    )


def connect(
    members: DataFrame,
    nodes: DataFrame,
    may_be_similar: Comparison,
    are_similar: Comparison,
) -> DataFrame:
    """Return the connected component ``label`` of each ``node`` in ``nodes``.

    ``members`` comes from :func:`find_collision_buckets`. ``nodes`` provides a ``text`` and a compact ``sketch`` for
    each member. Two nodes have an edge if they share a bucket, their sketches pass ``may_be_similar`` and their texts
    pass ``are_similar``.
    """
    texts = nodes.select("node", "text")
    labels = nodes.select("node", col("node").alias("label"))
    node_buckets = members.groupBy("node").agg(
        F.sum("size").alias("company"), collect_list("bucket").alias("buckets")
    )
    pending = members.join(nodes.join(node_buckets, "node"), "node").selectExpr(
        "bucket",
        "node",
        "sketch",
        "company",
        "filter(buckets, b -> b < bucket) AS earlier_buckets",
        "node AS label",
    )
    n_pivots = 1
    while (unresolved := Snapshot(_with_pivots(pending, n_pivots - 1))).count:
        pairs = lookup_join(
            _candidate_pairs(unresolved.rows, may_be_similar), texts, ["node"]
        )
        pairs = lookup_join(pairs, texts.toDF("pivot", "pivot_text"), ["pivot"])
        edges = Snapshot(
            pairs.filter(are_similar(col("pivot_text"), col("text"))).select(
                "src", "dst"
            )
        )
        if edges.count:
            labels = _merged(labels, edges.rows)
        pending = (
            unresolved.rows.filter("NOT is_pivot")
            .drop("is_pivot", "label")
            .join(labels, "node")
        )
        n_pivots *= _PIVOT_GROWTH
    return labels
