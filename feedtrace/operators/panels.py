"""Broker dashboard panels, computed for every minute (``eval_time``) at which a series is live.

The traffic metrics are cumulative counters despite their names, so their sums are running totals;
:func:`compute_topic_rates` converts them to rates.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, struct, when

from feedtrace.operators.series import (
    LABELS,
    compute_counter_increases,
    evaluate_instant_vectors,
    select_series,
    find_zero_runs,
)
from feedtrace.operators.skew import with_row_number

# Metric names, as the brokers export them.
UP = "up"
TOPIC_COUNTERS = "kafka_server_BrokerTopicMetrics_Count"
MESSAGES_IN_TOTAL = "kafka_server_brokertopicmetrics_messagesin_total"
REPLICA_GAUGES = "kafka_server_ReplicaManager_Value"
BROKER_AND_CONTROLLER_METRICS = "kafka_server_BrokerTopicMetrics_.*|kafka_controller_.*"

# Values of the name label.
MESSAGES_IN = "MessagesInPerSec"
BYTES_IN = "BytesInPerSec"
BYTES_OUT = "BytesOutPerSec"
PRODUCE_REQUESTS = "TotalProduceRequestsPerSec"
OFFLINE_REPLICAS = "OfflineReplicaCount"

# Scrape job name for the brokers.
BROKER_JOB = "kafka-brokers-jmx"

TRAFFIC_COUNTERS = {
    "messages_in": MESSAGES_IN,
    "bytes_in": BYTES_IN,
    "bytes_out": BYTES_OUT,
}


def _count_or_null(condition: Column) -> Column:
    """Count matching rows, or return null if there are none, so a panel without series shows no data instead of 0."""
    return F.sum(when(condition, 1))


def compute_broker_health(
    samples: DataFrame, broker_job: str = BROKER_JOB
) -> DataFrame:
    """Count active clusters, online brokers, instances without offline replicas, and offline replicas in one pass."""
    metric, value = col("metric"), col("value")
    panel = (
        when(metric == TOPIC_COUNTERS, "clusters")
        .when((metric == UP) & (col("job") == broker_job), "brokers")
        .when(
            (metric == REPLICA_GAUGES) & (col("name") == OFFLINE_REPLICAS), "replicas"
        )
    )
    is_clusters, is_brokers, is_replicas = (
        col("panel") == name for name in ["clusters", "brokers", "replicas"]
    )
    # Only the broker and replica panels need per-series values. Counters are needed only per cluster, and all other
    # series only ensure their minute has a row, so both are pre-aggregated to one sample per minute before the shuffle.
    tagged = (
        select_series(samples)
        .withColumn("panel", panel)
        .withColumn(
            "member",
            when(is_clusters, col("cluster")).when(is_replicas, col("instance")),
        )
        .withColumn("own_labels", when(is_brokers | is_replicas, struct(*LABELS)))
    )
    return (
        evaluate_instant_vectors(
            tagged, keep=["panel", "member"], series=["own_labels"]
        )
        .groupBy("eval_time", "panel", "member")
        .agg(
            _count_or_null(is_brokers & (value == 1)).alias("online"),
            bool_or(is_replicas & (value == 0)).alias("is_healthy"),
            F.sum(when(is_replicas, value)).alias("offline"),
        )
        .groupBy("eval_time")
        .agg(
            _count_or_null(is_clusters).alias("active_clusters"),
            F.sum("online").alias("brokers_online"),
            _count_or_null(col("is_healthy")).alias("healthy_instances"),
            F.sum("offline").alias("offline_replicas"),
        )
    )


def _select_traffic_samples(samples: DataFrame) -> DataFrame:
    topic_samples = samples.filter(col("topic") != "")
    return select_series(
        topic_samples,
        {"metric": TOPIC_COUNTERS, "name": list(TRAFFIC_COUNTERS.values())},
    )


def _get_live_counters(
    samples: DataFrame, keep_cols: list[str], **labels: str
) -> DataFrame:
    return evaluate_instant_vectors(
        select_series(samples, {"metric": TOPIC_COUNTERS, **labels}), keep_cols
    )


def compute_topic_traffic(samples: DataFrame) -> DataFrame:
    """Sum messages in, bytes in and bytes out per topic."""
    totals = [
        F.sum(when(col("name") == name, col("value"))).alias(panel)
        for panel, name in TRAFFIC_COUNTERS.items()
    ]
    return (
        evaluate_instant_vectors(_select_traffic_samples(samples), ["topic", "name"])
        .groupBy("eval_time", "topic")
        .agg(*totals)
    )


def count_topics(samples: DataFrame) -> DataFrame:
    """Count topics in two ways.

    ``panel_count`` counts the groups by topic and subtracts one for the broker-level totals, which have no topic, even
    when those are absent. ``labelled_topics`` counts only non-empty topics.
    """
    topics = evaluate_instant_vectors(
        select_series(samples, {"metric": MESSAGES_IN_TOTAL}),
        keep=["topic"],
        series=["topic"],
    )
    return topics.groupBy("eval_time").agg(
        (count("*") - 1).alias("panel_count"),
        count_if(col("topic") != "").alias("labelled_topics"),
    )


def count_series_per_topic(samples: DataFrame) -> DataFrame:
    """Count live counter series per topic. Broker-level totals are grouped under the topic ``''``."""
    return (
        _get_live_counters(samples, ["topic"])
        .groupBy("eval_time", "topic")
        .agg(count("*").alias("series_count"))
    )


def sum_topic_messages(samples: DataFrame, topic: str) -> DataFrame:
    """Sum the messages received by ``topic`` across all brokers."""
    by_minute = _get_live_counters(samples, [], name=MESSAGES_IN, topic=topic).groupBy(
        "eval_time"
    )
    return by_minute.agg(
        F.sum("value").alias("total_messages"), count("*").alias("series_count")
    )


def rank_topics_by_messages(samples: DataFrame) -> DataFrame:
    """Rank each minute's topics by ascending message count, as ``sort_position``."""
    by_topic = _get_live_counters(samples, ["topic"], name=MESSAGES_IN).groupBy(
        "eval_time", "topic"
    )
    totals = by_topic.agg(F.sum("value").alias("messages"))
    return with_row_number(
        totals, ["eval_time"], ["messages", "topic"], "sort_position"
    ).withColumn("sort_position", col("sort_position").cast("int"))


def sum_produce_requests(samples: DataFrame) -> DataFrame:
    """Sum the produce request counters per broker, both with and without a topic label."""
    by_broker = _get_live_counters(
        samples, ["instance"], name=PRODUCE_REQUESTS
    ).groupBy("eval_time", "instance")
    return by_broker.agg(F.sum("value").alias("requests"))


def compute_topic_rates(
    samples: DataFrame, window: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Compute the total increase and per-second rate of the traffic counters per topic and clock-aligned window."""
    seconds = window.total_seconds()
    return (
        compute_counter_increases(_select_traffic_samples(samples), ["topic", "name"])
        .groupBy(
            F.window("ts", f"{seconds:f} seconds")["start"].alias("window_start"),
            "topic",
            "name",
        )
        .agg(
            F.sum("increase").alias("increase"),
            (F.sum("increase") / seconds).alias("per_second"),
        )
    )


def detect_outages(samples: DataFrame) -> DataFrame:
    """Find the periods in which a scrape target was reported down."""
    return find_zero_runs(select_series(samples, {"metric": UP})).select(
        "cluster",
        "instance",
        "job",
        "started_at",
        "last_down_at",
        "recovered_at",
        "down_samples",
    )
