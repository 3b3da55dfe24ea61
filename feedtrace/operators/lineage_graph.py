"""Queries over the whole lineage graph, across any number of hops and namespaces."""

from __future__ import annotations

from collections.abc import Callable
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from feedtrace.functions.stages import OUTPUT
from feedtrace.operators.components import (
    connected_components,
    summarize_components,
    strongly_connected_components,
)
from feedtrace.operators.event_log import (
    COLUMN_KEY,
    DATASET_KEY,
    IN_COLUMN,
    IN_DATASET,
    OUT_COLUMN,
    OUT_DATASET,
    get_current_columns,
    explode_event_datasets,
    spanning_dataset_edges,
    explode_column_edges,
    stated_dataset_edges,
    explode_output_datasets,
)
from feedtrace.operators.events import NO_DESCRIPTION
from feedtrace.operators.graph import (
    MIN_HOPS,
    PathMetric,
    NodeIndex,
    compute_topological_levels,
    propagate_values,
)
from feedtrace.operators.reach import count_reachable_nodes
from feedtrace.operators.skew import lookup_join
from feedtrace.operators.spec_edges import IDENTITY
from feedtrace.workspace import materialize, stored_result


def _add_prefix(prefix: str, names: list[str]) -> list[str]:
    return [f"{prefix}_{name}" for name in names]


def _build_dataset_graph(
    events: DataFrame,
    ordered: bool = False,
    edges_of: Callable[[DataFrame], DataFrame] = stated_dataset_edges,
) -> tuple[NodeIndex, DataFrame]:
    index = NodeIndex(explode_event_datasets(events), ordered)
    edges = edges_of(events).select(*IN_DATASET, *OUT_DATASET).distinct()
    return index, index.encode(
        index.encode(edges, IN_DATASET, "src"), OUT_DATASET, "dst"
    )


def _build_column_graph(
    events: DataFrame, ordered: bool = False
) -> tuple[NodeIndex, DataFrame]:
    """Return an index of the columns that have edges, and the encoded edges.

    ``is_copy`` is true if any event declares the edge as an identity transformation.
    """
    grouped_edges = explode_column_edges(events).groupBy(*IN_COLUMN, *OUT_COLUMN)
    edges = materialize(
        grouped_edges.agg(
            bool_or(col("transformation_type") == IDENTITY).alias("is_copy")
        )
    )
    index = NodeIndex(
        edges.select(*IN_COLUMN).union(edges.select(*OUT_COLUMN)).toDF(*COLUMN_KEY),
        ordered,
    )
    return index, index.encode(index.encode(edges, IN_COLUMN, "src"), OUT_COLUMN, "dst")


@stored_result
def column_origins(events: DataFrame) -> DataFrame:
    """Trace each column back to its origins: the upstream columns that have no inputs.

    ``hops`` is the length of the shortest path. ``unmodified`` is true if some path has only identity transformations.
    """
    index, edges = _build_column_graph(events)
    edges = materialize(edges)
    origins = edges.select(col("src").alias("node")).subtract(edges.select("dst"))
    seeds = origins.withColumns(
        {"origin": col("node"), "hops": lit(0), "unmodified": lit(True)}
    )
    unmodified_metric = PathMetric(bool_or, "is_copy", and_)
    reached = propagate_values(
        seeds, edges, hops=MIN_HOPS, unmodified=unmodified_metric
    ).filter("hops > 0")
    origin_cols = _add_prefix("origin", COLUMN_KEY)
    decoded = index.decode(
        index.decode(reached, "node", COLUMN_KEY), "origin", origin_cols
    )
    return decoded.select(*COLUMN_KEY, *origin_cols, "hops", "unmodified")


@stored_result
def inherited_descriptions(events: DataFrame) -> DataFrame:
    """Propagate the nearest upstream description to each undescribed column, along identity edges only."""
    index, edges = _build_column_graph(events, ordered=True)
    has_description = ~col("description").isin("", NO_DESCRIPTION)
    described = materialize(
        index.nodes.join(
            get_current_columns(events).filter(has_description).drop("type"), COLUMN_KEY
        )
    )
    seeds = described.select(
        "node",
        struct(lit(0).alias("hops"), col("node").alias("source")).alias("nearest"),
    )
    nearest_metric = PathMetric(
        F.min,
        "struct(1 AS hops)",
        lambda path, edge: path.withField("hops", path["hops"] + edge["hops"]),
    )
    reached = propagate_values(seeds, edges.filter("is_copy"), nearest=nearest_metric)
    targets = index.decode(
        reached.select("node", "nearest.*").filter("hops > 0"), "node", COLUMN_KEY
    )
    source_cols = _add_prefix("source", COLUMN_KEY)
    sources = described.toDF(*source_cols, "source", "description")
    return lookup_join(targets, sources, ["source"]).select(
        *COLUMN_KEY, "description", *source_cols, "hops"
    )


@stored_result
def unused_columns(events: DataFrame, final_dataset: str = OUTPUT) -> DataFrame:
    """Find current columns with no path to a final dataset. ``has_consumers`` is true if anything reads them."""
    index, edges = _build_column_graph(events)
    edges = materialize(edges.select("src", "dst"))
    is_final = col("dataset") == final_dataset
    seeds = index.nodes.filter(is_final).select("node", lit(True).alias("is_used"))
    used = propagate_values(
        seeds, edges.toDF("dst", "src"), is_used=PathMetric(bool_or)
    )
    consumed = (
        edges.select(col("src").alias("node"))
        .distinct()
        .join(used, "node", "left")
        .fillna(False)
    )
    return (
        get_current_columns(events)
        .filter(~is_final)
        .join(index.decode(consumed, "node", COLUMN_KEY), COLUMN_KEY, "left")
        .filter(~col("is_used").eqNullSafe(True))
        .select(*COLUMN_KEY, col("is_used").isNotNull().alias("has_consumers"))
    )


@stored_result
def dataset_impact(events: DataFrame) -> DataFrame:
    """Count the datasets and other namespaces downstream of each dataset, and the hops to the farthest dataset."""
    index, edges = _build_dataset_graph(events)
    reached = count_reachable_nodes(
        index.nodes.select("node", col("namespace").alias("group")), edges
    )
    return index.decode(reached, "source", DATASET_KEY).select(
        *DATASET_KEY,
        (col("nodes") - 1).alias("downstream_datasets"),
        (col("groups") - 1).alias("other_namespaces"),
        "max_hops",
    )


@stored_result
def stale_datasets(events: DataFrame) -> DataFrame:
    """Find datasets last written before an upstream dataset, and report the latest such upstream as the cause.

    Ties on write time go to the first cause by name. Only the top-ranked cause is propagated along the edges,
    so the state is one row per dataset regardless of graph depth.
    """
    index, edges = _build_dataset_graph(events, ordered=True)
    last_written = (
        explode_output_datasets(events)
        .groupBy(*DATASET_KEY)
        .agg(F.max("event_time").alias("built_at"))
    )
    build_times = materialize(index.encode(last_written, DATASET_KEY, "node"))
    seeds = build_times.selectExpr("node", "struct(built_at, -node AS rank) AS latest")
    stale = (
        propagate_values(seeds, edges, latest=PathMetric(F.max))
        .join(build_times, "node")
        .filter("latest.built_at > built_at")
    )
    causes = stale.selectExpr(
        "node", "built_at", "-latest.rank AS cause", "latest.built_at AS cause_built_at"
    )
    cause_cols = _add_prefix("cause", DATASET_KEY)
    decoded = index.decode(
        index.decode(causes, "node", DATASET_KEY), "cause", cause_cols
    )
    return decoded.select(*DATASET_KEY, "built_at", *cause_cols, "cause_built_at")


@stored_result
def build_order(events: DataFrame) -> DataFrame:
    """Compute each dataset's topological build level. Datasets in or downstream of a cycle are ``blocked``."""
    index, edges = _build_dataset_graph(events)
    decoded = index.decode(
        compute_topological_levels(index.nodes, edges), "node", DATASET_KEY
    )
    return decoded.select(
        *DATASET_KEY,
        col("level").alias("build_level"),
        col("level").isNull().alias("blocked"),
    )


def _decode_components(
    index: NodeIndex, labelled: DataFrame, prefix: str, *extra_cols: str
) -> DataFrame:
    """Return each labelled dataset with its component's first member and size. ``index`` must be ordered."""
    first_member_cols = _add_prefix(prefix, DATASET_KEY)
    decoded = index.decode(
        index.decode(summarize_components(labelled), "node", DATASET_KEY),
        "first",
        first_member_cols,
    )
    return decoded.select(
        *DATASET_KEY,
        *first_member_cols,
        col("size").alias(f"{prefix}_size"),
        *extra_cols,
    )


@stored_result
def components(events: DataFrame) -> DataFrame:
    """Group the datasets into weakly connected components."""
    index, edges = _build_dataset_graph(
        events, ordered=True, edges_of=spanning_dataset_edges
    )
    return _decode_components(
        index, connected_components(index.nodes, edges), "component"
    )


@stored_result
def cycles(events: DataFrame) -> DataFrame:
    """Find datasets in cycles, grouped by strongly connected component. ``feeds_itself`` flags a self-loop."""
    index, edges = _build_dataset_graph(events, ordered=True)
    edges = materialize(edges)
    self_loops = edges.filter(col("src") == col("dst")).select(
        col("src").alias("node"), "dst"
    )
    labelled = (
        strongly_connected_components(edges)
        .join(self_loops, "node", "full")
        .select(
            "node",
            struct(
                "label", when(col("label").isNull(), col("node")).alias("alone")
            ).alias("label"),
            col("dst").isNotNull().alias("feeds_itself"),
        )
    )
    return _decode_components(index, labelled, "loop", "feeds_itself")
