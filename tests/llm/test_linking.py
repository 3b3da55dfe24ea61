"""Tests that pivot-based linking yields the same connected components as all-pairs comparison within each bucket."""

from __future__ import annotations

import random
from itertools import combinations
from operator import eq, ne

from pyspark.sql import functions as F
from pyspark.sql.functions import col, udf

from feedtrace.llm.linking import connect, find_collision_buckets
from tests.llm.corpora import label_connected_components


def group_nodes_by_label(labels: dict) -> set[frozenset]:
    return {
        frozenset(node for node in labels if labels[node] == label)
        for label in set(labels.values())
    }


def test_no_links_are_missed_in_buckets_of_mostly_dissimilar_nodes(spark):
    rng = random.Random(1)
    values = {node: rng.randrange(3000) for node in range(400)}
    buckets = [rng.sample(range(400), size) for size in (300, 120, 40, 3, 2, 1)]
    entries_df = spark.createDataFrame(
        [(b, n) for b, nodes in enumerate(buckets) for n in nodes],
        "bucket int, node long",
    )
    items_df = spark.createDataFrame(
        list(values.items()), "node long, text int"
    ).withColumn("sketch", col("node") % 8)

    labels_df = connect(
        find_collision_buckets(entries_df),
        items_df,
        ne,
        lambda a, b: F.abs(a - b) <= 10,
    )

    pairs = [
        (a, b) for nodes in buckets for a, b in combinations(nodes, 2) if a % 8 != b % 8
    ]
    expected = label_connected_components(
        values, [(a, b) for a, b in pairs if abs(values[a] - values[b]) <= 10]
    )
    assert group_nodes_by_label(dict(labels_df.collect())) == group_nodes_by_label(
        expected
    )


def test_large_duplicate_cluster_needs_linear_number_of_comparisons(spark):
    items_df = spark.range(3000).selectExpr(
        "id AS node", "IF(id < 2995, 0, id) AS text", "0 AS sketch"
    )
    entries_df = items_df.selectExpr("explode(sequence(1, 4)) AS bucket", "node")
    comparisons = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def are_equal(a, b):
        comparisons.add(1)
        return a == b

    labels_df = connect(find_collision_buckets(entries_df), items_df, eq, are_equal)
    assert labels_df.select("label").distinct().count() == 6
    assert comparisons.value < 8 * 3000
