"""Jobs and reports on the lineage event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, sort_array

from feedtrace.operators import event_log, lineage_graph
from feedtrace.operators.events import with_event_summary, flatten_sorted_edges
from feedtrace.plans import data_lineage, spec_lineage
from feedtrace.plans.event_log import (
    export_events,
    load_bundles,
    save_edge_validity,
    save_run_history,
    upsert_catalog,
)
from feedtrace.sources.events import read_bundle_files
from feedtrace.sources.tables import read_table
from feedtrace.workspace import new_folder


def _read_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lineage_events")


def load_event_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the valid events from all saved bundles, merging by event ID."""
    bundles_df = read_table(spark, tables_dir, "event_bundles")
    return load_bundles(bundles_df, new_folder(spark, "bundled-events")).drop(
        "saved_at", "inputs", "outputs"
    )


def lineage_bundle_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save spec and document lineage as bundles and reload them into one event table, with all schemas and edges."""
    base_dir = new_folder(spark, "bundle-round-trip")
    spec_lineage_dir = f"{base_dir}/published/specs"
    doc_lineage_dir = f"{base_dir}/published/documents"
    specs_df, docs_df, files_df = (
        read_table(spark, tables_dir, name)
        for name in ["spec_files", "schema_docs", "data_files"]
    )
    spec_lineage.bundle_lineage(
        spec_lineage.publish_lineage(specs_df, spec_lineage_dir), spec_lineage_dir
    )
    data_lineage.bundle_document_lineage(
        data_lineage.publish_document_lineage(docs_df, files_df, doc_lineage_dir),
        doc_lineage_dir,
    )
    events_df = load_bundles(
        read_bundle_files(spark, f"{base_dir}/published/*/bundles"),
        f"{base_dir}/loaded",
    )
    return with_event_summary(events_df).select(
        "namespace",
        "job_name",
        "label",
        "output_dataset",
        sort_array("input_datasets").alias("input_datasets"),
        "field_names",
        flatten_sorted_edges(get("outputs", 0)["column_lineage"]).alias("edges"),
    )


def job_run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the state and duration of every job run, flagging each job's latest run."""
    return save_run_history(
        _read_events(spark, tables_dir), new_folder(spark, "job-runs")
    )


def export_events_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the events as JSON Lines in the interchange format."""
    return export_events(
        _read_events(spark, tables_dir), new_folder(spark, "exported-events")
    )


def dataset_catalog_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert each dataset's current schema and producing job into the catalog."""
    return upsert_catalog(
        _read_events(spark, tables_dir), new_folder(spark, "dataset-catalog")
    )


def events_to_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract column lineage edges from the events, with first-seen and last-seen timestamps."""
    return event_log.build_column_edge_history(_read_events(spark, tables_dir))


def column_lineage_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the validity intervals of each column lineage edge, with their start and end events."""
    return save_edge_validity(
        _read_events(spark, tables_dir), new_folder(spark, "lineage-history")
    )


def dataset_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return dataset-level lineage edges and the jobs that produced them."""
    return event_log.build_dataset_edge_history(_read_events(spark, tables_dir))


def dangling_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find lineage inputs that reference a dataset or field not declared by any event."""
    return event_log.find_dangling_inputs(_read_events(spark, tables_dir))


def schema_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect added columns, dropped columns and type changes between consecutive runs of each dataset."""
    return event_log.detect_schema_changes(_read_events(spark, tables_dir))


def identity_type_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find identity-mapped columns whose type differs from the source column's."""
    return event_log.find_identity_type_conflicts(_read_events(spark, tables_dir))


def column_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trace each column back to its root source columns."""
    return lineage_graph.column_origins(_read_events(spark, tables_dir))


def inherit_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill in missing descriptions from the nearest documented upstream column along identity edges."""
    return lineage_graph.inherited_descriptions(_read_events(spark, tables_dir))


def unused_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find upstream columns with no lineage path to an output extract."""
    return lineage_graph.unused_columns(_read_events(spark, tables_dir))


def dataset_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the downstream impact of a change to each dataset."""
    return lineage_graph.dataset_impact(_read_events(spark, tables_dir))


def stale_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find datasets that need rebuilding, with the more recently written upstream dataset that made each stale."""
    return lineage_graph.stale_datasets(_read_events(spark, tables_dir))


def dataset_build_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each dataset a topological build level, or flag it as blocked by a cycle."""
    return lineage_graph.build_order(_read_events(spark, tables_dir))


def lineage_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group datasets into the connected components of the lineage graph."""
    return lineage_graph.components(_read_events(spark, tables_dir))


def lineage_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find datasets in lineage cycles, grouped by strongly connected component."""
    return lineage_graph.cycles(_read_events(spark, tables_dir))
