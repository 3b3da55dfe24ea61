"""Streaming jobs that consume a topic from the earliest offset. Late messages are never dropped.

``source`` and ``options`` are passed to :func:`feedtrace.sources.streams.stream_topic`.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp

from feedtrace.functions.times import epoch_micros, timedelta_to_micros
from feedtrace.operators.messages import (
    with_event_digest,
    extract_message_edges,
    parse_samples,
)
from feedtrace.sinks.stored_table import StoredTable
from feedtrace.sources.streams import stream_topic
from feedtrace.streaming.runner import RunningJob, start
from feedtrace.workspace import Snapshot, run_concurrently


def _open_message_table(df: DataFrame, folder: str) -> StoredTable:
    """Open a table with one row per message, keyed by partition and offset.

    A redelivered message keeps its ``sent_at``, so deduplication only scans that hour's bucket. Unlike a
    watermark, this detects duplicates of any age, and it needs no state that grows with the topic.
    """
    sent_at_micros = epoch_micros(col("sent_at"))
    hour_micros = timedelta_to_micros(timedelta(hours=1))
    return StoredTable(
        df.sparkSession,
        folder,
        df.schema,
        ["partition_no", "offset_no"],
        sent_at_micros,
        hour_micros,
    )


def replay_topic(
    spark: SparkSession,
    source: str,
    topic: str,
    output_dir: str,
    every: str | None = None,
    **options: str | int,
) -> RunningJob:
    """Write each message of a topic to ``messages`` exactly once."""
    messages = stream_topic(spark, source, topic, **options).drop("topic")
    table = _open_message_table(messages, f"{output_dir}/messages")
    return RunningJob(
        [start(messages, table.insert_new, f"{output_dir}/checkpoint", every)], table
    )


def _filter_valid_samples(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("problem").isNull()).drop("problem", "payload")


def _filter_invalid_samples(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.dropna(subset="problem").select(
        "partition_no", "offset_no", "sent_at", "problem", "payload"
    )


def ingest_samples(
    spark: SparkSession,
    source: str,
    topic: str,
    output_dir: str,
    every: str | None = None,
    **options: str | int,
) -> RunningJob:
    """Append a topic's JSON metric samples to ``samples``, and quarantine invalid messages in ``rejected``."""
    parsed_df = parse_samples(stream_topic(spark, source, topic, **options))
    samples_table = _open_message_table(
        _filter_valid_samples(parsed_df), f"{output_dir}/samples"
    )
    rejected_table = _open_message_table(
        _filter_invalid_samples(parsed_df), f"{output_dir}/rejected"
    )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Snapshot(batch_df) as snapshot_df:
            run_concurrently(
                batch_df.sparkSession,
                lambda: samples_table.insert_new(
                    _filter_valid_samples(snapshot_df), batch_id
                ),
                lambda: rejected_table.insert_new(
                    _filter_invalid_samples(snapshot_df), batch_id
                ),
            )

    return RunningJob(
        [start(parsed_df, load_batch, f"{output_dir}/checkpoint", every)], samples_table
    )


def ingest_lineage_edges(
    spark: SparkSession,
    source: str,
    topic: str,
    output_dir: str,
    every: str | None = None,
    memory: str = "1 hour",
    **options: str | int,
) -> RunningJob:
    """Append column lineage edges from a topic's JSON events to ``edges``; malformed payloads go to ``rejected``.

    ``memory`` is how long the state store retains a payload's digest, which drops the common case of quick resends
    before edge extraction. The watermark uses processing time, so a message is never late, regardless of its age.

    Remaining events are checked against the stored files' Bloom filters. A new event scans no files, and a correction
    or a resend of any age scans only those containing its ID. ``memory`` therefore affects the cost but not the result.
    """
    messages = stream_topic(spark, source, topic, **options).drop("topic")
    schema = extract_message_edges(messages).schema
    edges_table = StoredTable(
        spark, f"{output_dir}/edges", schema, schema.names, lookup=["event_id"]
    )
    rejected_table = _open_message_table(messages, f"{output_dir}/rejected")

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Snapshot(batch_df) as snapshot_df:
            run_concurrently(
                batch_df.sparkSession,
                lambda: edges_table.insert_new(
                    extract_message_edges(snapshot_df.filter("is_readable")), batch_id
                ),
                lambda: rejected_table.insert_new(
                    snapshot_df.filter("NOT is_readable").select(*messages.columns),
                    batch_id,
                ),
            )

    watermarked_df = (
        with_event_digest(messages)
        .withColumn("read_at", current_timestamp())
        .withWatermark("read_at", memory)
    )
    deduplicated_df = watermarked_df.dropDuplicatesWithinWatermark(["digest"])
    return RunningJob(
        [start(deduplicated_df, load_batch, f"{output_dir}/checkpoint", every)],
        edges_table,
    )
