"""Jobs that publish lineage derived from data files and JSON schema documents."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, when

from feedtrace.functions.csv_text import has_header
from feedtrace.functions.event_json import event_json
from feedtrace.functions.stages import BASE_STAGING, OUTPUT
from feedtrace.operators.bundles import add_document_event_labels
from feedtrace.operators.data_files import infer_column_types, get_paired_files
from feedtrace.operators.events import (
    to_schema_fields,
    build_events,
    build_document_events,
    build_job_struct,
    with_event_summary,
)
from feedtrace.plans.event_log import publish_events
from feedtrace.plans.run_log import RunLog
from feedtrace.sinks.files import write_bundles, write_json, write_parquet, write_report
from feedtrace.sources.schema_docs import (
    BARE_LIST_SLOT,
    explode_document_keys,
    flatten_keys,
    merge_document_keys,
    find_unreadable_docs,
)
from feedtrace.workspace import run_concurrently


def publish_inferred_schemas(
    files: DataFrame, output_dir: str, event_time: datetime | None = None
) -> DataFrame:
    """Infer the column types of each namespace's base staging and output files, and return the ``columns`` table.

    Writes one JSON object per namespace to ``bundles``, with an ``input_lineage`` event that declares the staging file
    and an ``output_lineage`` event that links it to the output.
    """
    pairs = get_paired_files(files.filter(has_header(col("body"))))
    columns = write_parquet(infer_column_types(pairs), f"{output_dir}/columns")
    dataset = col("dataset")
    inputs = when(dataset == OUTPUT, lit([BASE_STAGING])).otherwise(array())
    jobs = columns.filter(col("ordinal") == 1).select(
        "namespace",
        dataset.alias("output_dataset"),
        inline(array(build_job_struct(dataset, "schema-inference", inputs))),
    )
    events = build_events(
        jobs, to_schema_fields(columns, col("inferred_type")), None, event_time
    )
    label = when(col("job_name") == OUTPUT, "output_lineage").otherwise("input_lineage")
    labelled_events = with_event_summary(events).withColumns(
        {"label": label, "event_json": event_json()}
    )
    write_bundles(labelled_events, f"{output_dir}/bundles")
    return columns


def publish_document_lineage(
    docs: DataFrame,
    files: DataFrame,
    output_dir: str,
    event_time: datetime | None = None,
) -> DataFrame:
    """Publish one event per record type in the schema documents and one for the output file, and return the ``events``.

    Documents that are not JSON objects are reported in ``unreadable_documents``.
    """
    output_columns = infer_column_types(files.filter(col("dataset") == OUTPUT)).fillna(
        "", "column_name"
    )
    events = build_document_events(
        merge_document_keys(docs),
        to_schema_fields(output_columns, col("inferred_type")),
        event_time,
    )
    unreadable_docs = find_unreadable_docs(docs).drop("body")
    published_events, _ = run_concurrently(
        docs.sparkSession,
        lambda: publish_events(events, output_dir),
        lambda: write_report(
            unreadable_docs,
            f"{output_dir}/unreadable_documents",
            "Unreadable schema documents",
        ),
    )
    return published_events


def bundle_document_lineage(published_events: DataFrame, output_dir: str) -> None:
    """Write the events from :func:`publish_document_lineage` to ``bundles``, one labelled bundle per namespace."""
    write_bundles(add_document_event_labels(published_events), f"{output_dir}/bundles")


def export_flat_schemas(
    docs: DataFrame,
    output_dir: str,
    write: Callable[[DataFrame, str], DataFrame] = write_json,
) -> DataFrame:
    """Flatten nested schema documents to one row per column, writing JSON to ``intermediate`` and then ``final``."""
    columns = flatten_keys(
        explode_document_keys(docs.filter(col("slot") != BARE_LIST_SLOT)).drop("slot")
    )
    return write(write(columns, f"{output_dir}/intermediate"), f"{output_dir}/final")


def trace_flat_schema_export(
    docs: DataFrame, output_dir: str, event_time: datetime | None = None
) -> DataFrame:
    """Run :func:`export_flat_schemas`, record its lineage in ``run_log`` and return the columns it read or wrote."""
    run_log = RunLog(
        docs.sparkSession, "schema-export", "Flatten-Schema-Documents", event_time
    )
    export_flat_schemas(docs, output_dir, run_log.recording(write_json))
    return run_log.save(f"{output_dir}/run_log")
