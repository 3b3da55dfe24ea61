"""Approximate distinct counts of series and labels.

The estimates use HyperLogLog sketches, which are fixed-size, mergeable across tasks and batches, and unaffected by
duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    when,
    xxhash64,
)

from feedtrace.operators.panels import TOPIC_COUNTERS
from feedtrace.operators.series import LABELS, SERIES_KEY, scrape_window, select_series

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
_HLL_PRECISION_BITS = 14


def _approx_count_distinct(*columns: str, where: Column | None = None) -> Column:
    """Build an aggregate that estimates the distinct count of the combined columns. Empty strings count as values."""
    hashed = xxhash64(*columns)
    return hll_sketch_estimate(
        hll_sketch_agg(
            hashed if where is None else when(where, hashed), _HLL_PRECISION_BITS
        )
    )


def estimate_series_cardinality(samples: DataFrame) -> DataFrame:
    """Estimate distinct series, topics and instances per cluster and metric, regardless of sample values."""
    return (
        samples.fillna("", LABELS)
        .groupBy("cluster", "metric")
        .agg(
            _approx_count_distinct(*LABELS).alias("approx_series"),
            _approx_count_distinct("topic", where=col("topic") != "").alias(
                "approx_topics"
            ),
            _approx_count_distinct("instance").alias("approx_instances"),
            F.max("ts").alias("last_ts"),
        )
    )


def estimate_active_counts(samples: DataFrame) -> DataFrame:
    """Estimate distinct clusters, topics and series reporting a topic counter per minute. Supports streaming input."""
    return (
        select_series(samples, {"metric": TOPIC_COUNTERS})
        .select(*SERIES_KEY, scrape_window("ts")["start"].alias("window_start"))
        .groupBy("window_start")
        .agg(
            _approx_count_distinct("cluster").alias("approx_clusters"),
            _approx_count_distinct("topic", where=col("topic") != "").alias(
                "approx_topics"
            ),
            _approx_count_distinct(*LABELS).alias("approx_series"),
        )
    )
