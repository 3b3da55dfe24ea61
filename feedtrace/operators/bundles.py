"""Label, parse and deduplicate lineage events in saved bundles (JSON objects that map labels to events)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)

from feedtrace.functions.arrays import with_pushdown_barrier, make_struct
from feedtrace.functions.event_json import parse_event
from feedtrace.functions.json_text import json_members
from feedtrace.functions.stages import (
    INTERMEDIATE,
    OUTPUT,
    STAGING,
    is_stage,
    format_stage_name,
    record_type_of,
)
from feedtrace.operators.events import DOCUMENT_OUTPUT_JOB

_REQUIRED_STRING_COLUMNS = ["event_id", "event_type", "job_namespace", "job_name"]
_DETAIL_COLUMNS = [
    "event_type",
    "event_time",
    "producer",
    "job_namespace",
    "job_name",
    "run_id",
    "inputs",
    "outputs",
]

# Bundle labels, chosen by the event's output dataset; {} is a placeholder for the record type.
OUTPUT_LABEL = "Final Output"
STAGING_LABEL = "Account-Staging-{}"
INTERMEDIATE_LABEL = "Intermediate-{}"
FIXED_LABELS = {OUTPUT: OUTPUT_LABEL, STAGING.format(9004): "9004-Account-Staging"}


def add_spec_event_labels(events: DataFrame) -> DataFrame:
    """Add a ``label`` to each event generated from specs. A transpose uses its dataset name as the label."""
    dataset = col("output_dataset")
    label = coalesce(
        *(when(dataset == name, label) for name, label in FIXED_LABELS.items()),
        when(
            is_stage(dataset, STAGING),
            format_stage_name(STAGING_LABEL, record_type_of(dataset)),
        ),
        when(
            is_stage(dataset, INTERMEDIATE),
            format_stage_name(INTERMEDIATE_LABEL, record_type_of(dataset)),
        ),
        dataset,
    )
    return events.withColumn("label", label)


def add_document_event_labels(events: DataFrame) -> DataFrame:
    """Add a ``label`` to each event generated from schema documents: its key, or ``OUTPUT_LABEL`` for the output.

    If a key collides with the label of its namespace's output event, the key's event is dropped.
    """
    is_output = col("job_name") == DOCUMENT_OUTPUT_JOB
    labelled = events.withColumn(
        "label", when(is_output, OUTPUT_LABEL).otherwise(col("output_dataset"))
    )
    outputs = labelled.filter(is_output)
    others = labelled.filter(~is_output)
    may_collide = col("label") == OUTPUT_LABEL
    non_colliding = others.filter(may_collide).join(outputs, "namespace", "anti")
    return outputs.unionByName(others.filter(~may_collide)).unionByName(non_colliding)


def explode_bundles(bundles: DataFrame) -> DataFrame:
    """Explode bundles into one row per event. An unparseable bundle yields one row with a null label.

    ``problem`` holds the validation error, or null for a valid event.
    """
    body, event = col("body"), col("event")
    placeholder = array(make_struct(key=lit(None), value=lit(None)))
    members = inline(coalesce(json_members(body), placeholder)).alias("label", "text")
    problem = coalesce(
        when(col("label").isNull(), "unreadable_bundle"),
        *(
            when(coalesce(event[name], lit("")) == "", f"missing_{name}")
            for name in _REQUIRED_STRING_COLUMNS
        ),
        when(event["event_time"].isNull(), "unreadable_event_time"),
    )
    return (
        bundles.select("bundle_id", "saved_at", members)
        .withColumn("event", with_pushdown_barrier(parse_event("text")))
        .select(
            "event.event_id",
            "saved_at",
            "bundle_id",
            "label",
            *(f"event.{name}" for name in _DETAIL_COLUMNS),
            coalesce(array_size("event.inputs"), lit(0)).alias("input_count"),
            coalesce(array_size("event.outputs"), lit(0)).alias("output_count"),
            lit(1).cast("bigint").alias("copies"),
            problem.alias("problem"),
        )
    )


def latest_copies(events: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the latest saved copy and summing ``copies``. Partial results can be merged again."""
    record = struct(
        "saved_at",
        "bundle_id",
        "label",
        *_DETAIL_COLUMNS,
        "input_count",
        "output_count",
    )
    deduplicated = events.groupBy("event_id").agg(
        F.max(record).alias("latest"), F.sum("copies").alias("copies")
    )
    return deduplicated.select("event_id", "latest.*", "copies")
