"""Validity intervals for column edges (SCD type 2). An edge expires at the next dataset version that omits it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, transform, when

from feedtrace.functions.arrays import last_per_key, select_struct_fields
from feedtrace.functions.times import utc_literal
from feedtrace.operators.event_log import (
    IN_COLUMN,
    OUT_COLUMN,
    OUT_DATASET,
    filter_completed_events,
    explode_column_edges,
)
from feedtrace.operators.skew import lookup_join, with_row_number
from feedtrace.workspace import materialize

EDGE_KEY = [*IN_COLUMN, *OUT_COLUMN, "transformation_type"]


def _filter_lineage_versions(events: DataFrame) -> DataFrame:
    """Return completed events, keeping only the last ``outputs`` entry with column lineage for each dataset."""

    def with_dataset_key(output: Column) -> Column:
        is_version = (
            output["namespace"].isNotNull()
            & output["name"].isNotNull()
            & output["column_lineage"].isNotNull()
        )
        return output.withField(
            "dataset", when(is_version, array(output["namespace"], output["name"]))
        )

    keyed_outputs = transform(
        select_struct_fields("outputs", "namespace", "name", "column_lineage"),
        with_dataset_key,
    )
    return filter_completed_events(events).withColumn(
        "outputs", last_per_key(keyed_outputs, "dataset")
    )


def compute_edge_validity(events: DataFrame) -> DataFrame:
    """Return one row per column edge and interval of consecutive output dataset versions that contain it.

    A version is a completed event that reports the dataset's column lineage, even if empty. Versions are ordered by
    event time, then id. Each row holds the interval's first version (``from_event_id``, ``valid_from``) and the version
    after its last (``to_event_id``, ``valid_to``), which is null while the edge is still valid.

    This is a gaps-and-islands query: the version number minus the edge's occurrence number is constant within an
    interval. Both row numbers are computed over sorted ranges, so a heavily skewed dataset is spread across tasks.
    """
    events = _filter_lineage_versions(events)
    version_key = [*OUT_DATASET, "event_id"]
    datasets = inline(select_struct_fields("outputs", "namespace", "name")).alias(
        *OUT_DATASET
    )
    outputs = events.select("event_id", "event_time", datasets)
    versions = materialize(
        with_row_number(
            outputs.distinct(), OUT_DATASET, ["event_time", "event_id"], "number"
        )
    )
    versioned_edges = (
        explode_column_edges(events)
        .drop("event_time")
        .distinct()
        .join(versions.drop("event_time"), version_key)
    )
    numbered_edges = with_row_number(
        versioned_edges.drop("event_id"), EDGE_KEY, ["number"], "times_stated"
    )
    intervals = numbered_edges.groupBy(*EDGE_KEY, expr("number - times_stated")).agg(
        F.min("number").alias("from"), (F.max("number") + 1).alias("to")
    )
    for bound in ("from", "to"):
        renames = {
            "event_id": f"{bound}_event_id",
            "event_time": f"valid_{bound}",
            "number": bound,
        }
        intervals = lookup_join(
            intervals,
            versions.withColumnsRenamed(renames),
            [*OUT_DATASET, bound],
            "left",
        )
    return intervals.select(
        *EDGE_KEY, "from_event_id", "valid_from", "to_event_id", "valid_to"
    )


def get_edges_as_of(validity: DataFrame, as_of: datetime) -> DataFrame:
    """Return the edges that were valid at ``as_of``, reflecting all events up to and including that time."""
    cutoff = utc_literal(as_of)
    return validity.filter(
        (col("valid_from") <= cutoff) & ~(col("valid_to") <= cutoff).eqNullSafe(True)
    ).select(*EDGE_KEY)
