"""Build lineage events from flat tables of jobs, fields and edges.

* jobs: ``namespace, job_name, producer, output_dataset, input_datasets``
* fields: ``namespace, dataset, ordinal, name, type, description``
* edges: see :mod:`feedtrace.operators.spec_edges`

The events follow the schema of the ``lineage_events`` table. Rows are nested only in this final step, and no
aggregation collects more rows than a single event needs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    inline,
    lit,
    lower,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from feedtrace.functions.arrays import (
    any_of,
    collect_ordered_list,
    make_struct,
    collect_sorted_set,
)
from feedtrace.functions.data_types import UNKNOWN_EMPTY_FIELD, normalise_type
from feedtrace.functions.event_json import event_json
from feedtrace.functions.stages import (
    BASE_INTERMEDIATE,
    BASE_STAGING,
    INTERMEDIATE,
    OUTPUT,
    STAGING,
    TRANSPOSE,
    format_stage_name,
    record_type_of,
)
from feedtrace.functions.text import default_if_empty, stable_uuid
from feedtrace.functions.times import utc_literal, utc_now
from feedtrace.operators.spec_model import in_stage
from feedtrace.schemas import COLUMN_LINEAGE, DATASETS

COMPLETE = "COMPLETE"
NO_DESCRIPTION = "No description available"
DOCUMENT_OUTPUT_JOB = "Transform-to-Output"

# The columns added by :func:`with_event_summary`.
SUMMARY_COLUMNS = [
    "namespace",
    "output_dataset",
    "input_datasets",
    "field_names",
    "field_count",
    "edge_count",
]


def to_schema_fields(
    columns: DataFrame,
    column_type: Column,
    description: Column | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert ``namespace, dataset, ordinal, column_name`` rows to schema fields, passing through the ``keep`` columns."""
    return columns.select(
        "namespace",
        "dataset",
        "ordinal",
        col("column_name").alias("name"),
        column_type.alias("type"),
        lit(description).cast("string").alias("description"),
        *keep,
    )


def declared_fields(
    spec: DataFrame, blank_type: str = UNKNOWN_EMPTY_FIELD, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one field per spec row, with its normalised type."""
    return to_schema_fields(
        spec, normalise_type(col("data_type"), blank_type), keep=keep
    )


def described_fields(spec: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Like :func:`declared_fields`, but use the spec's last ``details`` for each column name as the description."""
    column_window = Window.partitionBy("namespace", "dataset", "column_name")
    description = default_if_empty(
        max_by("details", "ordinal").over(column_window), NO_DESCRIPTION
    )
    return to_schema_fields(
        spec, normalise_type(col("data_type"), UNKNOWN_EMPTY_FIELD), description, keep
    )


def build_schema_facets(fields: DataFrame) -> DataFrame:
    """Return one row per ``namespace`` and ``dataset`` with its ``fields`` sorted by ordinal."""
    field = struct("name", "type", "description")
    return fields.groupBy("namespace", "dataset").agg(
        collect_ordered_list(field, "ordinal").alias("fields")
    )


def build_lineage_facets(edges: DataFrame) -> DataFrame:
    """Return one row per ``namespace`` and ``dataset`` with incoming edges, nested by field in ``column_lineage``."""
    input_field = make_struct(
        namespace=col("namespace"), name=col("in_dataset"), field=col("in_field")
    )
    dataset_key = ["namespace", "dataset"]
    transformation_cols = ["transformation_type", "transformation_description"]
    return (
        edges.withColumnsRenamed({"out_dataset": "dataset", "out_field": "field"})
        .groupBy(*dataset_key, "field", *transformation_cols)
        .agg(collect_ordered_list(input_field, "pos").alias("input_fields"))
        .groupBy(*dataset_key)
        .agg(
            sort_array(
                collect_list(struct("field", "input_fields", *transformation_cols))
            ).alias("column_lineage")
        )
    )


def build_job_struct(
    name: Column | str, producer: Column | str, inputs: Column
) -> Column:
    """Build a struct of ``job_name``, ``producer`` and ``input_datasets``."""
    return make_struct(
        job_name=lit(name),
        producer=lit(producer),
        input_datasets=inputs.cast("array<string>"),
    )


def build_stage_jobs(datasets: DataFrame) -> DataFrame:
    """Return the job that writes each ``namespace, dataset``.

    ``datasets`` may contain duplicates and must include the intermediate datasets. A staging dataset is listed as an
    input even if it has no spec.
    """
    dataset = col("dataset")
    upstream_datasets = col("feeders")
    record_type = record_type_of(dataset)
    downstream = when(
        in_stage(TRANSPOSE), format_stage_name(INTERMEDIATE, record_type)
    ).when(in_stage(INTERMEDIATE), OUTPUT)
    dataset_refs = array(
        make_struct(dataset=dataset, feeder=lit(None)),
        make_struct(dataset=downstream, feeder=dataset),
    )
    existing_datasets = (
        datasets.select("namespace", "dataset")
        .distinct()
        .select("namespace", inline(dataset_refs))
        .dropna(subset="dataset")
        .groupBy("namespace", "dataset")
        .agg(
            any_of(col("feeder").isNull()).alias("is_present"),
            collect_sorted_set("feeder").alias("feeders"),
        )
        .filter("is_present")
    )
    staging = array(format_stage_name(STAGING, record_type))
    # The job name, the producer and the inputs for each kind of dataset.
    job = (
        when(
            in_stage(OUTPUT),
            build_job_struct(
                "Transform-Intermediate-to-Output",
                "transform-intermediate-to-output",
                upstream_datasets,
            ),
        )
        .when(
            in_stage(TRANSPOSE),
            build_job_struct(
                format_stage_name("Transform-Staging-to-Transpose-{}", record_type),
                "transpose-staging-process",
                staging,
            ),
        )
        .when(
            in_stage(INTERMEDIATE) & (size(upstream_datasets) > 0),
            build_job_struct(
                format_stage_name(
                    "Transform-Transpose-to-Intermediate-{}", record_type
                ),
                "transform-transpose-to-intermediate",
                upstream_datasets,
            ),
        )
        .when(
            dataset == BASE_INTERMEDIATE,
            build_job_struct(
                "Transform-Input-to-Intermediate",
                "transform-input-to-intermediate",
                staging,
            ),
        )
        .when(
            in_stage(INTERMEDIATE),
            build_job_struct(
                format_stage_name("Transform-{}-to-Intermediate", record_type),
                "transform-input-to-intermediate",
                staging,
            ),
        )
        .when(
            dataset == BASE_STAGING,
            build_job_struct(
                "Account-Staging-Process", "account-staging-process", array()
            ),
        )
        .otherwise(build_job_struct(dataset, lower(dataset), array()))
    )
    return existing_datasets.select(
        "namespace", dataset.alias("output_dataset"), inline(array(job))
    )


def build_job_events(
    jobs: DataFrame, inputs: Column, outputs: Column, event_time: datetime | None
) -> DataFrame:
    """Build one event per job from prebuilt dataset arrays, timestamped at ``event_time`` (default: now).

    Ids are derived deterministically from the job and the timestamp, so they are stable across task retries.
    """
    timestamp = utc_literal(event_time or utc_now())
    id_parts = [
        col("namespace"),
        col("job_name"),
        col("output_dataset"),
        timestamp.cast("string"),
    ]
    return jobs.select(
        stable_uuid(lit("event"), *id_parts).alias("event_id"),
        lit(COMPLETE).alias("event_type"),
        timestamp.alias("event_time"),
        "producer",
        col("namespace").alias("job_namespace"),
        "job_name",
        stable_uuid(lit("run"), *id_parts).alias("run_id"),
        inputs.cast(DATASETS).alias("inputs"),
        outputs.cast(DATASETS).alias("outputs"),
    )


def build_events(
    jobs: DataFrame,
    fields: DataFrame,
    edges: DataFrame | None,
    event_time: datetime | None,
) -> DataFrame:
    """Build one event per job, with a schema on every dataset and column lineage on the output."""
    job_key = ["namespace", "job_name", "producer", "output_dataset"]
    if edges is None:
        jobs = jobs.withColumn("column_lineage", lit(None).cast(COLUMN_LINEAGE))
    else:
        facets = build_lineage_facets(edges).withColumnRenamed(
            "dataset", "output_dataset"
        )
        jobs = jobs.join(facets, ["namespace", "output_dataset"], "left")
    # Prepend the output to the inputs so that a single join and aggregation handle both.
    dataset_names = array_prepend("input_datasets", col("output_dataset"))
    datasets_with_lineage = arrays_zip(
        dataset_names.alias("dataset"), array("column_lineage").alias("lineage")
    )
    job_datasets = (
        jobs.select(*job_key, posexplode(datasets_with_lineage).alias("place", "side"))
        .select(*job_key, "place", "side.*")
        .join(build_schema_facets(fields), ["namespace", "dataset"], "left")
    )
    dataset = struct("namespace", "dataset", "fields", "lineage")
    ordered_datasets = sort_array(
        collect_list(make_struct(place=col("place"), dataset=dataset))
    )["dataset"]
    nested_jobs = job_datasets.groupBy(*job_key).agg(ordered_datasets.alias("datasets"))
    return build_job_events(
        nested_jobs,
        F.slice("datasets", 2, size("datasets")),
        F.slice("datasets", 1, 1),
        event_time,
    )


def build_edge_events(
    edges: DataFrame, producer: str, event_time: datetime | None
) -> DataFrame:
    """Build one event per dataset with only its column lineage, listing the referenced datasets as inputs."""
    jobs = build_lineage_facets(edges).withColumns(
        {
            "job_name": concat(lit("Trace-"), "dataset"),
            "producer": lit(producer),
            "output_dataset": col("dataset"),
        }
    )
    input_names = sort_array(
        array_distinct(flatten("column_lineage.input_fields")["name"])
    )
    inputs = transform(
        input_names, lambda name: struct("namespace", name, lit(None), lit(None))
    )
    outputs = array(struct("namespace", "dataset", lit(None), "column_lineage"))
    return build_job_events(jobs, inputs, outputs, event_time)


def _schema_only_datasets() -> Column:
    """Wrap a :func:`build_schema_facets` row in a single-element dataset array without column lineage."""
    return array(struct("namespace", "dataset", "fields", lit(None)))


def build_schema_events(fields: DataFrame, event_time: datetime | None) -> DataFrame:
    """Build one schema-only event per dataset."""
    jobs = build_schema_facets(fields).withColumns(
        {
            "job_name": concat(lit("Publish-"), "dataset"),
            "producer": lit("schema-publisher"),
            "output_dataset": col("dataset"),
        }
    )
    return build_job_events(jobs, array(), _schema_only_datasets(), event_time)


def build_document_events(
    keys: DataFrame, output_fields: DataFrame, event_time: datetime | None
) -> DataFrame:
    """Build one event per merged schema document key, plus one per namespace linking its keys to its output."""

    def to_field(column: Column) -> Column:
        return make_struct(
            name=column["name"], type=column["type"], description=lit(None)
        )

    source = struct(
        "namespace", "dataset_name", transform("columns", to_field), lit(None)
    )
    sources = keys.select(
        "namespace",
        "dataset_name",
        "first_mention",
        array(source).cast(DATASETS).alias("source"),
    )
    extract_jobs = sources.select(
        "namespace",
        concat(lit("Extract-"), "dataset_name").alias("job_name"),
        lit("json-source").alias("producer"),
        col("dataset_name").alias("output_dataset"),
        array().cast(DATASETS).alias("inputs"),
        col("source").alias("outputs"),
    )
    output_jobs = (
        sources.groupBy("namespace")
        .agg(
            flatten(collect_ordered_list(col("source"), "first_mention")).alias(
                "inputs"
            )
        )
        .join(build_schema_facets(output_fields), "namespace")
        .select(
            "namespace",
            lit(DOCUMENT_OUTPUT_JOB).alias("job_name"),
            lit("transform-to-output").alias("producer"),
            col("dataset").alias("output_dataset"),
            "inputs",
            _schema_only_datasets().cast(DATASETS).alias("outputs"),
        )
    )
    return build_job_events(
        extract_jobs.unionByName(output_jobs), col("inputs"), col("outputs"), event_time
    )


def serialize_events(events: DataFrame) -> DataFrame:
    """Deduplicate events by id and return ``event_id``, ``event_type``, ``event_time``, ``run_id`` and ``event_json``.

    Events read from JSON keep their original line, including any facets this library doesn't recognise. A missing id
    is replaced with a hash of that line.
    """
    if "event_json" in events.columns:
        json_line = col("event_json")
        events = events.withColumn(
            "event_id", coalesce("event_id", stable_uuid(json_line))
        )
    else:
        json_line = event_json()
    deduplicated = events.dropDuplicates(["event_id"])
    return deduplicated.select(
        "event_id", "event_type", "event_time", "run_id", json_line.alias("event_json")
    )


def edge_count(column_lineage: Column) -> Column:
    return coalesce(array_size(flatten(column_lineage["input_fields"])), lit(0)).cast(
        "bigint"
    )


def flatten_sorted_edges(column_lineage: Column) -> Column:
    """Flatten a lineage facet into a sorted, non-null array of ``out_field, in_dataset, in_field, transformation_type``."""

    def get_incoming_edges(entry: Column) -> Column:
        def build_edge(source: Column) -> Column:
            endpoints = {
                "out_field": entry["field"],
                "in_dataset": source["name"],
                "in_field": source["field"],
            }
            return make_struct(
                **endpoints, transformation_type=entry["transformation_type"]
            )

        return coalesce(transform(entry["input_fields"], build_edge), array())

    return coalesce(
        sort_array(flatten(transform(column_lineage, get_incoming_edges))), array()
    )


def with_event_summary(events: DataFrame) -> DataFrame:
    """Add the name and count columns in ``SUMMARY_COLUMNS``. Assumes each event has a single output."""
    output = get("outputs", 0)
    field_names = coalesce(output["fields"]["name"], array())
    return events.withColumns(
        {
            "namespace": col("job_namespace"),
            "output_dataset": output["name"],
            "input_datasets": col("inputs.name"),
            "field_names": field_names,
            "field_count": size(field_names).cast("bigint"),
            "edge_count": edge_count(output["column_lineage"]),
        }
    )
