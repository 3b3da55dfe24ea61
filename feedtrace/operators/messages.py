"""Parse topic message payloads into metric samples or lineage events. Supports batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    sha2,
    unhex,
    when,
)

from feedtrace.functions.arrays import with_pushdown_barrier
from feedtrace.functions.event_json import parse_event
from feedtrace.functions.json_text import is_json_object, parse_json, variant_as_string
from feedtrace.functions.times import from_epoch_micros
from feedtrace.operators.event_log import explode_column_edges
from feedtrace.operators.series import LABELS

# Maximum valid sample timestamp, in epoch milliseconds: the start of the year 2100.
MAX_SAMPLE_EPOCH_MILLIS = 4_102_444_800_000

# Parse string fields as variants, since a string column would also accept numbers and objects.
_LABELS_SCHEMA = ", ".join(f"{label}: variant" for label in LABELS)
_SAMPLE_SCHEMA = (
    f"metric variant, labels struct<{_LABELS_SCHEMA}>, ts bigint, value double"
)


def parse_samples(messages: DataFrame) -> DataFrame:
    """Parse payloads of the form ``{"metric": string, "labels": {...}, "ts": epoch milliseconds, "value": number}``.

    Each message keeps its partition, offset and ``sent_at``. Valid messages get the typed sample columns; invalid ones
    get an error code in ``problem`` and keep their ``payload``.
    """
    payload = col("payload")
    sample = col("sample")
    metric = variant_as_string(sample["metric"])
    has_valid_ts = sample["ts"].between(0, MAX_SAMPLE_EPOCH_MILLIS).eqNullSafe(True)
    error_code = (
        when(sample.isNull(), "not_a_json_object")
        .when(coalesce(metric, lit("")) == "", "bad_metric")
        .when(~has_valid_ts, "bad_ts")
        .when(sample["value"].isNull(), "bad_value")
    )
    parsed = messages.withColumn(
        "sample",
        with_pushdown_barrier(
            when(is_json_object(payload), parse_json(payload, _SAMPLE_SCHEMA))
        ),
    )
    return parsed.select(
        "partition_no",
        "offset_no",
        when(has_valid_ts, from_epoch_micros(sample["ts"] * 1000)).alias("ts"),
        metric.alias("metric"),
        *(
            coalesce(variant_as_string(sample["labels"][label]), lit("")).alias(label)
            for label in LABELS
        ),
        sample["value"].alias("value"),
        "sent_at",
        error_code.alias("problem"),
        when(error_code.isNotNull(), payload).alias("payload"),
    )


def with_event_digest(messages: DataFrame) -> DataFrame:
    """Add ``is_readable``, true if the payload is a JSON object, and a ``digest`` for deduplicating redeliveries.

    Events are keyed by payload, and unreadable messages by partition and offset.
    """
    dedup_key = when(col("is_readable"), col("payload")).otherwise(
        concat_ws(":", "partition_no", "offset_no")
    )
    validated = messages.withColumn(
        "is_readable",
        with_pushdown_barrier(is_json_object(col("payload")).eqNullSafe(True)),
    )
    return validated.withColumn("digest", unhex(sha2(dedup_key, 256)))


def extract_message_edges(messages: DataFrame) -> DataFrame:
    """Extract column edges from completed events that have an ID. Payloads must be JSON objects."""
    events = messages.select(inline(array(parse_event("payload"))))
    return explode_column_edges(events.filter(col("event_id") != "")).drop("event_time")
