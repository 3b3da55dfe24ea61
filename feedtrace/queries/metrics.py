"""Batch and streaming queries for broker metric dashboards and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedtrace.operators import cardinality, panels, series
from feedtrace.queries.topics import POSTINGS_TOPIC
from feedtrace.sources.streams import stream_table
from feedtrace.sources.tables import read_table, table_path
from feedtrace.streaming import metrics as streaming
from feedtrace.workspace import new_folder


def _read_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "metric_samples")


def _read_sample_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_table(
        spark, table_path(tables_dir, "metric_samples"), "metric_samples"
    )


def instant_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the current value of each series."""
    return series.get_instant_vector(_read_samples(spark, tables_dir))


def select_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the time span and latest value of each broker-topic and controller series."""
    matchers = {"metric": panels.BROKER_AND_CONTROLLER_METRICS}
    return series.compute_series_spans(
        series.select_series(_read_samples(spark, tables_dir), matching=matchers)
    )


def broker_health_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the broker health panels for each minute."""
    return panels.compute_broker_health(_read_samples(spark, tables_dir))


def topic_traffic_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the traffic panels for each minute and topic."""
    return panels.compute_topic_traffic(_read_samples(spark, tables_dir))


def topic_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count active topics for each minute."""
    return panels.count_topics(_read_samples(spark, tables_dir))


def series_per_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count active series for each minute and topic."""
    return panels.count_series_per_topic(_read_samples(spark, tables_dir))


def topic_message_total(
    spark: SparkSession, tables_dir: str, topic: str = POSTINGS_TOPIC
) -> DataFrame:
    """Return a topic's total message count at each minute."""
    return panels.sum_topic_messages(_read_samples(spark, tables_dir), topic)


def topics_by_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank topics by total message count at each minute."""
    return panels.rank_topics_by_messages(_read_samples(spark, tables_dir))


def produce_requests_per_broker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each broker's total produce request count at each minute."""
    return panels.sum_produce_requests(_read_samples(spark, tables_dir))


def topic_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute per-second traffic rates over five-minute windows, handling counter resets."""
    return panels.compute_topic_rates(_read_samples(spark, tables_dir))


def broker_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the intervals during which a broker or node was reported down."""
    return panels.detect_outages(_read_samples(spark, tables_dir))


def approx_series_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate distinct series, topic and instance counts per cluster and metric."""
    return cardinality.estimate_series_cardinality(_read_samples(spark, tables_dir))


def stream_traffic_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incrementally update the traffic panels per scrape interval, dropping late samples."""
    samples = _read_sample_stream(spark, tables_dir)
    return streaming.maintain_traffic_panel(
        samples, new_folder(spark, "traffic-panel")
    ).result()


def stream_closed_traffic_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append each window's traffic panels once, after the watermark has closed the window."""
    samples = _read_sample_stream(spark, tables_dir)
    return streaming.append_closed_panels(
        samples, new_folder(spark, "closed-panels")
    ).result()


def stream_instant_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest value of every series seen on the stream, flagging those still active."""
    samples = _read_sample_stream(spark, tables_dir)
    latest_samples = streaming.maintain_instant_vector(
        samples, new_folder(spark, "instant-vector")
    ).result()
    return latest_samples.withColumn("is_live", streaming.is_live(latest_samples))


def stream_late_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the stream's on-time and late samples per cluster and scrape minute."""
    samples = _read_sample_stream(spark, tables_dir)
    return streaming.account_for_late_samples(
        samples, new_folder(spark, "late-samples")
    ).result()


def stream_approx_active_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate active cluster, topic and series counts for each minute of the stream."""
    samples = _read_sample_stream(spark, tables_dir)
    return streaming.maintain_active_counts(
        samples, new_folder(spark, "active-counts")
    ).result()
