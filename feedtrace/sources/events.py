"""Readers for lineage events stored as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, xxhash64

from feedtrace.functions.event_json import parse_event
from feedtrace.functions.times import to_utc_ntz


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines events into the ``lineage_events`` schema, keeping each raw line as ``event_json``."""
    lines = spark.read.text(path).toDF("event_json")
    return lines.select(inline(array(parse_event("event_json"))), "event_json")


def read_bundle_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``{label: event}`` objects into the ``event_bundles`` schema.

    The ``part-`` files written by this library contain one bundle per line; any other file is read as a single bundle.
    A bundle that is rewritten to the same path is treated as a new bundle.
    """
    lines = spark.read.text(path, pathGlobFilter="part-*")
    files = spark.read.text(path, wholetext=True).filter(
        ~col("_metadata.file_name").startswith("part-")
    )
    saved_at = col("_metadata.file_modification_time")
    columns = [
        xxhash64("_metadata.file_path", saved_at, "value").alias("bundle_id"),
        to_utc_ntz(saved_at).alias("saved_at"),
        col("value").alias("body"),
    ]
    return lines.select(*columns).union(files.select(*columns))
