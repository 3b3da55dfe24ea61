"""Streaming sources that read tables and topics from the beginning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedtrace.filesystem import HadoopPath
from feedtrace.functions.times import to_utc_ntz
from feedtrace.schemas import TABLES

KAFKA_SCHEME = "kafka://"

# Cap the micro-batch size so that an interruption while processing a backlog loses only one batch of work.
BATCH_BYTES = 2**32
BATCH_MESSAGES = 10_000_000


def stream_table(
    spark: SparkSession,
    path: str,
    name: str,
    batch_size: int | None = None,
    **options: str | int,
) -> DataFrame:
    """Stream a Parquet folder, or replay a single file, using the schema of the named table.

    A micro-batch holds up to ``batch_size`` bytes, but at least one file. ``options`` are passed to the file source.
    """
    if "maxFilesPerTrigger" not in options:
        options = {"maxBytesPerTrigger": batch_size or BATCH_BYTES, **options}
    if HadoopPath(spark, path).is_file():
        # The file source only accepts a folder or a glob, so turn the file path into a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(TABLES[name]).options(**options).parquet(path)


def convert_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the schema of the ``topic_messages`` table."""
    return records.select(
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("offset_no"),
        to_utc_ntz(col("timestamp")).alias("sent_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("payload"),
    )


def stream_topic(
    spark: SparkSession,
    source: str,
    topic: str,
    batch_size: int | None = None,
    **options: str | int,
) -> DataFrame:
    """Stream the messages of one topic.

    ``source`` is the path of a ``topic_messages`` table, or ``kafka://host:port[,host:port]``, which requires Spark's
    Kafka connector on the classpath. ``batch_size`` is in bytes for a table and in messages for Kafka.
    """
    if not source.startswith(KAFKA_SCHEME):
        return stream_table(
            spark, source, "topic_messages", batch_size, **options
        ).filter(col("topic") == topic)
    reader = spark.readStream.format("kafka").option(
        "kafka.bootstrap.servers", source.removeprefix(KAFKA_SCHEME)
    )
    defaults = {
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": batch_size or BATCH_MESSAGES,
    }
    return convert_kafka_records(reader.options(**defaults | options).load())
