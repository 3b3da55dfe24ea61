"""Jobs that publish schemas and lineage from mapping specs.

Each job writes its events to ``<output_dir>/events`` as JSON Lines, all with the same ``event_time`` (the current time
by default), and its other outputs to sibling directories. A rerun overwrites them.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, explode, lit, row_number, struct

from feedtrace.functions.data_types import UNKNOWN_NOT_TEXT
from feedtrace.functions.stages import (
    BASE_INTERMEDIATE,
    BASE_STAGING,
    OUTPUT,
    STAGES,
    stage_of,
)
from feedtrace.operators import events, spec_edges
from feedtrace.operators.bundles import add_spec_event_labels
from feedtrace.operators.data_files import get_paired_files, get_paired_namespaces
from feedtrace.operators.spec_model import with_intermediates
from feedtrace.operators.spec_reports import find_stage_warnings
from feedtrace.plans.event_log import publish_events
from feedtrace.sinks.files import (
    validate_output_path,
    write_bundles,
    write_events,
    write_parquet,
    write_report,
)
from feedtrace.sinks.lineage_server import LineageServer, post_events
from feedtrace.sources import specs
from feedtrace.workspace import Snapshot, run_concurrently, scratch_space


def _load_valid_specs(
    spec_files: DataFrame, output_dir: str, rejection_key: str, report_subject: str
) -> DataFrame:
    """Write ``spec_rows``, excluding each ``rejection_key`` (file ID or namespace) that appears in ``rejected_files``."""
    with Snapshot(specs.parse_and_validate_long_rows(spec_files)) as rows:
        invalid_rows = rows.dropna(subset="problem")
        rejected_files = invalid_rows.groupBy(
            "file_id", "namespace", "dataset", col("problem").alias("reason")
        )
        rejected_files = rejected_files.agg(F.min("ordinal").alias("first_bad_row"))
        valid_rows = (
            rows.dropna(subset="ordinal")
            .join(rejected_files, rejection_key, "anti")
            .drop("file_id", "problem")
        )
        return run_concurrently(
            spec_files.sparkSession,
            lambda: write_parquet(valid_rows, f"{output_dir}/spec_rows"),
            lambda: write_report(
                rejected_files, f"{output_dir}/rejected_files", report_subject
            ),
        )[0]


def load_long_specs(spec_files: DataFrame, output_dir: str) -> DataFrame:
    """Load long-format specs into ``spec_rows``. Files that fail to load are reported in ``rejected_files``."""
    return _load_valid_specs(spec_files, output_dir, "file_id", "Rejected spec files")


def publish_lineage(
    spec_files: DataFrame,
    output_dir: str,
    event_time: datetime | None = None,
    describe: bool = False,
) -> DataFrame:
    """Publish the full lineage of long-format specs and return the saved events; ``describe`` adds column descriptions.

    Lineage built from only some of a namespace's specs would be misleading, so any namespace with a file in
    ``rejected_files`` is dropped entirely.
    """
    spec = _load_valid_specs(
        spec_files,
        output_dir,
        "namespace",
        "Rejected spec files, whose namespaces are dropped",
    )
    build_fields = events.described_fields if describe else events.declared_fields
    fields = with_intermediates(build_fields(spec, keep=["rec_type"]))
    jobs = events.build_stage_jobs(with_intermediates(spec))
    edges = spec_edges.build_column_edges(spec)
    return publish_events(
        events.build_events(jobs, fields, edges, event_time), output_dir
    )


def bundle_lineage(published_events: DataFrame, output_dir: str) -> None:
    """Write the events from :func:`publish_lineage` to ``bundles``, one labelled bundle per namespace."""
    write_bundles(add_spec_event_labels(published_events), f"{output_dir}/bundles")


def publish_spec_folder(
    spark: SparkSession,
    spec_dir: str,
    output_dir: str,
    event_time: datetime | None = None,
    describe: bool = False,
) -> DataFrame:
    """Publish and bundle the lineage of ``<spec_dir>/<namespace>/<dataset>.csv`` files."""
    validate_output_path(spark, output_dir, [spec_dir])
    published_events = publish_lineage(
        specs.read_spec_folder(spark, spec_dir), output_dir, event_time, describe
    )
    bundle_lineage(published_events, output_dir)
    return published_events


def publish_and_deliver(
    spec_files: DataFrame,
    server: LineageServer,
    output_dir: str,
    event_time: datetime | None = None,
    describe: bool = False,
    connections: int = 8,
) -> DataFrame:
    """Publish and bundle the lineage of long-format specs, post the same events and return the ``receipts``.

    A namespace's events are sent in stage order over one connection, so each is sent after its upstream events.
    Events that aren't accepted are reported in ``failures`` and do not block the rest.
    """
    published_events = publish_lineage(spec_files, output_dir, event_time, describe)
    bundle_lineage(published_events, output_dir)
    stage_index = array_position(lit(list(STAGES)), stage_of(col("output_dataset")))
    sort_key = struct(stage_index.alias("stage"), "output_dataset")
    queued = add_spec_event_labels(published_events).withColumns(
        {"queue": col("namespace"), "place": sort_key}
    )
    send_order = (
        row_number()
        .over(Window.partitionBy("queue").orderBy("place"))
        .alias("send_order")
    )
    event_columns = [
        "event_id",
        "namespace",
        "output_dataset",
        "job_name",
        "label",
        "field_count",
        "edge_count",
    ]
    with scratch_space(spec_files.sparkSession):
        responses = post_events(queued, server, connections)
        outcomes = responses.select(
            "event_id", "attempts", "status_code", "response", "accepted"
        )
        sent_events = queued.select(*event_columns, send_order).join(
            outcomes, "event_id"
        )
        receipts = write_parquet(sent_events, f"{output_dir}/receipts")
    write_report(
        receipts.filter("not accepted"), f"{output_dir}/failures", "Events not accepted"
    )
    return receipts


def save_column_edges(spec: DataFrame, output_dir: str) -> DataFrame:
    """Write all column edges of a spec table to ``edges``."""
    return write_parquet(spec_edges.build_column_edges(spec), f"{output_dir}/edges")


def _publish_schemas(
    fields: DataFrame, output_dir: str, event_time: datetime | None
) -> DataFrame:
    saved_fields = write_parquet(fields, f"{output_dir}/fields")
    write_events(
        events.build_schema_events(saved_fields, event_time), f"{output_dir}/events"
    )
    return saved_fields.withColumnsRenamed({"name": "column_name", "type": "data_type"})


def publish_described_schemas(
    spec_files: DataFrame, output_dir: str, event_time: datetime | None = None
) -> DataFrame:
    """Publish each long-format spec's schema with column types and descriptions, and return the ``fields``."""
    return _publish_schemas(
        events.described_fields(specs.long_spec_rows(spec_files)),
        output_dir,
        event_time,
    )


def publish_wide_schemas(
    spec_files: DataFrame, output_dir: str, event_time: datetime | None = None
) -> DataFrame:
    """Publish each wide-format spec's typed schema and return the ``fields`` with their record types."""
    fields = events.declared_fields(
        specs.wide_spec_rows(spec_files), UNKNOWN_NOT_TEXT, keep=["rec_type"]
    )
    return _publish_schemas(fields, output_dir, event_time)


def publish_wide_dataset_lineage(
    spec_files: DataFrame, output_dir: str, event_time: datetime | None = None
) -> DataFrame:
    """Publish dataset-level lineage from wide-format specs and return the saved events."""
    spec = write_parquet(specs.wide_spec_rows(spec_files), f"{output_dir}/spec_rows")
    datasets = with_intermediates(spec.fillna("", "column_name"), "rec_type_text")
    jobs = events.build_stage_jobs(datasets)
    fields = events.declared_fields(datasets, UNKNOWN_NOT_TEXT)
    return write_events(
        events.build_events(jobs, fields, None, event_time), f"{output_dir}/events"
    )


def _publish_edges(
    edges: DataFrame, producer: str, output_dir: str, event_time: datetime | None
) -> DataFrame:
    saved_edges = write_parquet(edges, f"{output_dir}/edges")
    write_events(
        events.build_edge_events(saved_edges, producer, event_time),
        f"{output_dir}/events",
    )
    return saved_edges


def publish_staging_matched_lineage(
    spec: DataFrame, output_dir: str, event_time: datetime | None = None
) -> DataFrame:
    """Publish lineage for output columns that match a staging column, and return the ``edges``."""
    return _publish_edges(
        spec_edges.build_staging_matched_edges(spec),
        "staging-match",
        output_dir,
        event_time,
    )


def publish_composite_lineage(
    spec: DataFrame, output_dir: str, event_time: datetime | None = None
) -> DataFrame:
    """Publish and return the composite key ``edges`` of every stage. Stages with none are reported in ``warnings``."""
    edges, _ = run_concurrently(
        spec.sparkSession,
        lambda: _publish_edges(
            spec_edges.build_all_stage_composite_edges(spec),
            "composite-keys",
            output_dir,
            event_time,
        ),
        lambda: write_report(
            find_stage_warnings(spec),
            f"{output_dir}/warnings",
            "Stages without datasets or conditions",
        ),
    )
    return edges


def _publish_base_lineage(
    files: DataFrame,
    read_rows: Callable[[DataFrame], DataFrame],
    output_dir: str,
    event_time: datetime | None,
) -> DataFrame:
    """Publish three events per namespace that has both a base staging and an output file, even if they have no rows."""
    spec = write_parquet(read_rows(get_paired_files(files)), f"{output_dir}/spec_rows")
    edges = write_parquet(spec_edges.build_base_edges(spec), f"{output_dir}/edges")
    stages = explode(lit([BASE_STAGING, BASE_INTERMEDIATE, OUTPUT]))
    jobs = events.build_stage_jobs(
        get_paired_namespaces(files).withColumn("dataset", stages)
    )
    fields = events.declared_fields(with_intermediates(spec))
    write_events(
        events.build_events(jobs, fields, edges, event_time), f"{output_dir}/events"
    )
    return edges


def publish_base_lineage(
    spec_files: DataFrame, output_dir: str, event_time: datetime | None = None
) -> DataFrame:
    """Publish the base record type's lineage from long-format specs, with composite keys, and return the ``edges``."""
    return _publish_base_lineage(
        specs.filter_long_files(spec_files),
        specs.long_spec_rows,
        output_dir,
        event_time,
    )


def publish_wide_base_lineage(
    spec_files: DataFrame, output_dir: str, event_time: datetime | None = None
) -> DataFrame:
    """Publish the base record type's lineage from wide-format specs and return the ``edges``."""
    return _publish_base_lineage(
        specs.filter_wide_files(spec_files),
        specs.wide_spec_rows,
        output_dir,
        event_time,
    )
