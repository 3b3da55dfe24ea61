"""Streaming queries that consume topics from the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedtrace.sources.tables import table_path
from feedtrace.streaming import topics
from feedtrace.workspace import new_folder

POSTINGS_TOPIC = "ledger-postings"
SAMPLES_TOPIC = "broker-samples"
EVENTS_TOPIC = "lineage-events"


def topic_replay(
    spark: SparkSession, tables_dir: str, topic: str = POSTINGS_TOPIC
) -> DataFrame:
    """Replay a topic, writing each message exactly once."""
    source_path = table_path(tables_dir, "topic_messages")
    return topics.replay_topic(
        spark, source_path, topic, new_folder(spark, "topic-replay")
    ).result()


def stream_ingest_samples(
    spark: SparkSession, tables_dir: str, topic: str = SAMPLES_TOPIC
) -> DataFrame:
    """Ingest a topic's valid metric samples into a typed table."""
    source_path = table_path(tables_dir, "topic_messages")
    return (
        topics.ingest_samples(
            spark, source_path, topic, new_folder(spark, "ingested-samples")
        )
        .result()
        .drop("sent_at")
    )


def stream_lineage_edges(
    spark: SparkSession, tables_dir: str, topic: str = EVENTS_TOPIC
) -> DataFrame:
    """Ingest deduplicated column edges from a topic's lineage events."""
    source_path = table_path(tables_dir, "topic_messages")
    return topics.ingest_lineage_edges(
        spark, source_path, topic, new_folder(spark, "streamed-edges")
    ).result()
