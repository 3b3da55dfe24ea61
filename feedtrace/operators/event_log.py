"""Derive run, dataset and column metadata from a lineage event log. Only completed runs contribute lineage.

Datasets are keyed by ``(namespace, dataset)`` and columns by ``(namespace, dataset, field)``. Events may be
redelivered and may arrive out of order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    get,
    hour,
    inline,
    lit,
    map_from_entries,
    map_zip_with,
    max_by,
    posexplode,
    struct,
    transform,
    when,
)

from feedtrace.functions.arrays import (
    with_pushdown_barrier,
    last_per_key,
    select_struct_fields,
    make_struct,
    collect_sorted_set,
)
from feedtrace.functions.data_types import normalise_type
from feedtrace.functions.times import floor_div, micros_between
from feedtrace.operators.events import COMPLETE
from feedtrace.operators.skew import lookup_join, with_lag
from feedtrace.operators.spec_edges import IDENTITY

DATASET_KEY = ["namespace", "dataset"]
COLUMN_KEY = [*DATASET_KEY, "field"]
IN_DATASET, OUT_DATASET = (
    [f"{side}_{name}" for name in DATASET_KEY] for side in ["in", "out"]
)
IN_COLUMN, OUT_COLUMN = (
    [f"{side}_{name}" for name in COLUMN_KEY] for side in ["in", "out"]
)

UNKNOWN_TRANSFORMATION = "UNKNOWN"
# The event types that begin and end a run.
START = "START"
TERMINAL_EVENT_TYPES = [COMPLETE, "FAIL", "ABORT"]


def filter_completed_events(events: DataFrame) -> DataFrame:
    return events.filter(col("event_type") == COMPLETE)


def explode_column_edges(events: DataFrame) -> DataFrame:
    """Return one row per input-to-output column edge in each completed event, without deduplicating."""
    outputs = inline(
        select_struct_fields("outputs", "namespace", "name", "column_lineage")
    ).alias(*OUT_DATASET, "lineage")
    return (
        filter_completed_events(events)
        .select("event_id", "event_time", outputs)
        .select("event_id", "event_time", *OUT_DATASET, inline("lineage"))
        .select(
            "event_id",
            inline("input_fields").alias(*IN_COLUMN),
            *OUT_DATASET,
            col("field").alias("out_field"),
            coalesce("transformation_type", lit(UNKNOWN_TRANSFORMATION)).alias(
                "transformation_type"
            ),
            "event_time",
        )
        .dropna(subset=IN_COLUMN + OUT_COLUMN)
    )


def _deduplicate_event_datasets(events: DataFrame) -> DataFrame:
    """Deduplicate completed events, reducing ``inputs`` and ``outputs`` to distinct, fully qualified dataset names."""

    def distinct_datasets(side: str) -> Column:
        datasets = select_struct_fields(side, "namespace", "name")
        qualified = F.filter(
            datasets,
            lambda dataset: dataset["namespace"].isNotNull()
            & dataset["name"].isNotNull(),
        )
        return array_distinct(qualified).alias(side)

    return (
        filter_completed_events(events)
        .select(
            "event_id",
            "event_time",
            "job_name",
            distinct_datasets("inputs"),
            distinct_datasets("outputs"),
        )
        .distinct()
    )


def stated_dataset_edges(events: DataFrame) -> DataFrame:
    """Return one row per input/output pair of each event, deduplicating before taking the cross product."""
    event_cols = ["event_id", "event_time", "job_name"]
    return (
        _deduplicate_event_datasets(events)
        .select(*event_cols, inline("inputs").alias(*IN_DATASET), "outputs")
        .select(*event_cols, *IN_DATASET, inline("outputs").alias(*OUT_DATASET))
    )


def spanning_dataset_edges(events: DataFrame) -> DataFrame:
    """Link each event's datasets to its first output, preserving the undirected connectivity of the full edge set."""
    events_with_edges = _deduplicate_event_datasets(events).filter(
        "size(inputs) > 0 AND size(outputs) > 0"
    )
    star_edges = events_with_edges.select(
        inline(concat("inputs", "outputs")), get("outputs", 0).alias("centre")
    )
    return star_edges.select("namespace", "name", "centre.*").toDF(
        *IN_DATASET, *OUT_DATASET
    )


def explode_event_datasets(events: DataFrame) -> DataFrame:
    """Return one row per occurrence of a dataset in a completed event's inputs or outputs."""
    datasets = concat(
        *(
            coalesce(select_struct_fields(side, "namespace", "name"), array())
            for side in ["inputs", "outputs"]
        )
    )
    return (
        filter_completed_events(events)
        .select(inline(datasets).alias(*DATASET_KEY))
        .dropna()
    )


def _first_last_seen_aggs() -> list[Column]:
    return [
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    ]


def build_column_edge_history(events: DataFrame) -> DataFrame:
    """Return the distinct column edges with their event counts and first and last seen times."""
    edges = (
        explode_column_edges(events)
        .distinct()
        .groupBy(*IN_COLUMN, *OUT_COLUMN, "transformation_type")
    )
    return edges.agg(count("*").alias("event_count"), *_first_last_seen_aggs())


def build_dataset_edge_history(events: DataFrame) -> DataFrame:
    """Return the distinct dataset edges with their event counts, job names and first and last seen times."""
    edges = stated_dataset_edges(events).groupBy(*IN_DATASET, *OUT_DATASET)
    return edges.agg(
        count("*").alias("event_count"),
        collect_sorted_set("job_name").alias("job_names"),
        *_first_last_seen_aggs(),
    )


def explode_output_datasets(events: DataFrame) -> DataFrame:
    """Return one row per output of each completed event, with its array ``position`` and its ``fields``, if reported."""
    event_cols = ["event_id", "event_time", "job_name"]
    outputs = posexplode(
        select_struct_fields("outputs", "namespace", "name", "fields")
    ).alias("position", "output")
    return (
        filter_completed_events(events)
        .select(*event_cols, outputs)
        .select(
            "output.namespace",
            col("output.name").alias("dataset"),
            *event_cols,
            "position",
            "output.fields",
        )
        .dropna(subset=DATASET_KEY)
    )


def extract_schema_versions(events: DataFrame) -> DataFrame:
    """Return the output datasets that include a schema, as rows that :func:`latest_versions` can merge."""
    return (
        explode_output_datasets(events)
        .dropna(subset="fields")
        .withColumn("first_seen", col("event_time"))
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Keep each dataset's latest version and earliest ``first_seen``. Partial results can be merged again."""
    version = struct("event_id", "event_time", "job_name", "position", "fields")
    return (
        versions.groupBy(*DATASET_KEY)
        .agg(
            max_by(version, struct("event_time", "event_id", "position")).alias(
                "latest"
            ),
            F.min("first_seen").alias("first_seen"),
        )
        .select(*DATASET_KEY, "latest.*", "first_seen")
    )


def get_current_columns(events: DataFrame) -> DataFrame:
    """Return the columns of each dataset's latest schema, using the last ``type`` and ``description`` for each name."""
    fields = inline(last_per_key(col("fields"), "name")).alias(
        "field", "type", "description"
    )
    return latest_versions(extract_schema_versions(events)).select(*DATASET_KEY, fields)


def find_dangling_inputs(events: DataFrame) -> DataFrame:
    """Return the edge input columns whose dataset or field was never declared as an output."""
    outputs = explode_output_datasets(events)
    declared_fields = outputs.select(
        *DATASET_KEY, explode("fields.name").alias("field")
    ).distinct()
    declared_datasets = (
        outputs.select(*DATASET_KEY)
        .distinct()
        .withColumn("problem", lit("unknown_field"))
    )
    inputs = (
        explode_column_edges(events)
        .groupBy(*IN_COLUMN)
        .agg(count_distinct(*OUT_COLUMN))
        .toDF(*COLUMN_KEY, "dependent_columns")
    )
    undeclared = lookup_join(inputs, declared_fields, COLUMN_KEY, "anti")
    return lookup_join(undeclared, declared_datasets, DATASET_KEY, "left").select(
        *COLUMN_KEY,
        coalesce("problem", lit("unknown_dataset")).alias("problem"),
        "dependent_columns",
    )


def detect_schema_changes(events: DataFrame) -> DataFrame:
    """Return the fields that were added, dropped or changed type between consecutive versions of a dataset."""

    def to_map_entry(field: Column) -> Column:
        # Wrap the type in a struct to distinguish a null type from a missing field.
        return struct(field["name"], make_struct(type=field["type"]))

    def to_type_map(fields_col: str) -> Column:
        return map_from_entries(
            transform(last_per_key(col(fields_col), "name"), to_map_entry)
        )

    versions = (
        extract_schema_versions(events)
        .groupBy(*DATASET_KEY, "event_time", "event_id")
        .agg(
            max_by(select_struct_fields("fields", "name", "type"), "position").alias(
                "fields"
            )
        )
    )
    hour_bucket = struct(col("event_time").cast("date"), hour("event_time"))
    version_pairs = with_lag(
        versions,
        DATASET_KEY,
        ["event_time", "event_id"],
        hour_bucket,
        "fields",
        "old_fields",
    )
    type_pairs = map_zip_with(
        to_type_map("old_fields"),
        to_type_map("fields"),
        lambda _, old, new: make_struct(old=old, new=new),
    )
    old, new = col("types.old"), col("types.new")
    return (
        version_pairs.filter(col("old_fields") != col("fields"))
        .select(
            *DATASET_KEY,
            "event_id",
            "event_time",
            explode(type_pairs).alias("field", "types"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            *DATASET_KEY,
            "event_id",
            "field",
            "event_time",
            when(old.isNull(), "added")
            .when(new.isNull(), "dropped")
            .otherwise("retyped")
            .alias("change_kind"),
            old["type"].alias("old_type"),
            new["type"].alias("new_type"),
        )
    )


def get_identity_edges(events: DataFrame) -> DataFrame:
    """Return the distinct column edges reported as identity transformations (unchanged copies)."""
    identity_edges = explode_column_edges(events).filter(
        col("transformation_type") == IDENTITY
    )
    return identity_edges.select(*IN_COLUMN, *OUT_COLUMN).distinct()


def find_identity_type_conflicts(events: DataFrame) -> DataFrame:
    """Return the identity edges whose input and output types are both known but differ in the current schemas."""
    column_types = get_current_columns(events).select(
        *COLUMN_KEY, with_pushdown_barrier(normalise_type(col("type"))).alias("type")
    )
    known_types = column_types.filter(~col("type").startswith("UNKNOWN"))
    edges = lookup_join(
        get_identity_edges(events), known_types.toDF(*IN_COLUMN, "in_type"), IN_COLUMN
    )
    edges = lookup_join(edges, known_types.toDF(*OUT_COLUMN, "out_type"), OUT_COLUMN)
    return edges.filter(col("in_type") != col("out_type")).select(
        *IN_COLUMN, *OUT_COLUMN, "in_type", "out_type"
    )


def summarize_job_runs(events: DataFrame) -> DataFrame:
    """Aggregate events of all types into one row per run, with its state, timings and an ``is_latest`` flag.

    The latest terminal event determines the state. Without one, a run is ``RUNNING`` if it has started, else ``UNKNOWN``.
    A job's latest run is the one with the most recent event. Ties are broken by the greater event or run id.
    """
    job_key = ["job_namespace", "job_name"]
    event_type = col("event_type")
    event_time = col("event_time")
    runs = (
        events.dropna(subset="run_id")
        .select(*job_key, "run_id", "event_id", event_type, event_time)
        .distinct()
        .groupBy(*job_key, "run_id")
        .agg(
            F.min(when(event_type == START, event_time)).alias("started_at"),
            F.max(
                when(
                    event_type.isin(TERMINAL_EVENT_TYPES),
                    struct(event_time, "event_id", event_type),
                )
            ).alias("closing"),
            count("*").alias("event_count"),
        )
    )
    latest_runs = (
        events.dropna(subset="run_id")
        .groupBy(*job_key)
        .agg(F.max(struct(event_time, "run_id"))["run_id"].alias("latest"))
    )
    started_at = col("started_at")
    ended_at = col("closing.event_time")
    return lookup_join(runs, latest_runs, job_key).select(
        *job_key,
        "run_id",
        coalesce(
            "closing.event_type",
            when(started_at.isNotNull(), "RUNNING"),
            lit("UNKNOWN"),
        ).alias("state"),
        started_at,
        ended_at.alias("ended_at"),
        floor_div(micros_between(started_at, ended_at), 1000).alias("duration_ms"),
        "event_count",
        (col("run_id") == col("latest")).alias("is_latest"),
    )
