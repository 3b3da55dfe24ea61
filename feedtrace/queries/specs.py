"""Lineage and report queries on mapping specs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, size

from feedtrace.operators import events, near_misses, spec_edges, spec_reports
from feedtrace.plans import spec_lineage, type_suggestions
from feedtrace.sources.specs import validate_long_files
from feedtrace.sources.tables import read_table
from feedtrace.workspace import new_folder


def spec_lineage_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each namespace's lineage events, with schemas and column lineage, from its long-format spec files."""
    spec_files = read_table(spark, tables_dir, "spec_files")
    published_events = spec_lineage.publish_lineage(
        spec_files, new_folder(spark, "spec-lineage")
    )
    return published_events.select(
        "namespace",
        "output_dataset",
        "job_name",
        "input_datasets",
        "field_count",
        "edge_count",
        "event_json",
    )


def described_schema_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the schema of each long-format spec file, with normalised types and descriptions."""
    spec_files = read_table(spark, tables_dir, "spec_files")
    return spec_lineage.publish_described_schemas(
        spec_files, new_folder(spark, "described-schemas")
    )


def many_to_one_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the base record type's column lineage, including composite keys, from two long-format spec files."""
    spec_files = read_table(spark, tables_dir, "spec_files")
    edges = spec_lineage.publish_base_lineage(
        spec_files, new_folder(spark, "base-lineage")
    )
    return edges.drop("transformation_description")


def wide_spec_dataset_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish dataset-level lineage events from wide-format spec files."""
    spec_files = read_table(spark, tables_dir, "spec_files")
    published_events = spec_lineage.publish_wide_dataset_lineage(
        spec_files, new_folder(spark, "wide-dataset-lineage")
    )
    return events.with_event_summary(published_events).select(
        "namespace", "output_dataset", "job_name", "input_datasets", "field_names"
    )


def wide_spec_typed_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the schema of each wide-format spec file and return one row per column with its data type."""
    spec_files = read_table(spark, tables_dir, "spec_files")
    fields = spec_lineage.publish_wide_schemas(
        spec_files, new_folder(spark, "wide-schemas")
    )
    return fields.select(
        "namespace", "dataset", "ordinal", "column_name", "rec_type", "data_type"
    )


def wide_spec_column_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the base record type's column lineage from two wide-format spec files."""
    spec_files = read_table(spark, tables_dir, "spec_files")
    edges = spec_lineage.publish_wide_base_lineage(
        spec_files, new_folder(spark, "wide-base-lineage")
    )
    return edges.withColumnRenamed("out_field", "field").drop("pos", "in_field")


def read_long_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all valid long-format spec files into one DataFrame."""
    return spec_lineage.load_long_specs(
        read_table(spark, tables_dir, "spec_files"), new_folder(spark, "long-specs")
    )


def spec_file_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate long-format spec files, reporting load errors and missing optional headers."""
    validation_results = validate_long_files(
        read_table(spark, tables_dir, "spec_files")
    )
    return validation_results.select(
        "file_id", "status", "row_count", "bad_rows", "first_bad_row", "absent_headers"
    )


def column_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive and save all column lineage edges from the specs."""
    return spec_lineage.save_column_edges(
        read_table(spark, tables_dir, "spec_rows"), new_folder(spark, "column-edges")
    )


def all_stage_composite_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish composite key lineage for every stage, with all datasets of the previous stage as candidate sources."""
    spec_rows = read_table(spark, tables_dir, "spec_rows")
    edges = spec_lineage.publish_composite_lineage(
        spec_rows, new_folder(spark, "composite-lineage")
    )
    return edges.drop("transformation_type", "transformation_description")


def staging_matched_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish lineage for output columns found in staging, via the transpose dataset when it contains them."""
    spec_rows = read_table(spark, tables_dir, "spec_rows")
    edges = spec_lineage.publish_staging_matched_lineage(
        spec_rows, new_folder(spark, "staging-matched-lineage")
    )
    return edges.select(
        "namespace",
        "out_dataset",
        col("out_field").alias("field"),
        "in_dataset",
        "is_fallback",
    )


def output_edges_by_rec_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link each output column only to the intermediate dataset of its own record type."""
    return spec_edges.build_output_edges_by_record_type(
        read_table(spark, tables_dir, "spec_rows")
    )


def lineage_facets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate column edges into one column lineage facet per dataset."""
    facets = events.build_lineage_facets(
        spec_edges.build_column_edges(read_table(spark, tables_dir, "spec_rows"))
    )
    lineage = col("column_lineage")
    struct_fields = [
        "field",
        "transformation_type",
        "transformation_description",
        "input_fields",
    ]
    return facets.select(
        "namespace",
        "dataset",
        size(lineage).cast("bigint").alias("field_count"),
        events.edge_count(lineage).alias("edge_count"),
        arrays_zip(*(lineage[name].alias(name) for name in struct_fields)).alias(
            "fields"
        ),
    )


def intermediate_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ordered, typed schema of each intermediate dataset."""
    return spec_reports.build_intermediate_schemas(
        read_table(spark, tables_dir, "spec_rows")
    )


def mapping_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each column mapping as direct, composite or unresolved, and flag suspicious entries."""
    return spec_reports.classify_mappings(read_table(spark, tables_dir, "spec_rows"))


def type_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise declared data types by namespace and type family."""
    return spec_reports.summarize_type_families(
        read_table(spark, tables_dir, "spec_rows")
    )


def derived_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find output columns that no upstream spec declares."""
    return spec_reports.find_derived_columns(read_table(spark, tables_dir, "spec_rows"))


def stage_schema_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each dataset's columns and types with those of its upstream dataset."""
    return spec_reports.diff_stage_schemas(read_table(spark, tables_dir, "spec_rows"))


def spec_stage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise datasets, fields, keys, edges and warnings per namespace and stage."""
    return spec_reports.summarize_stages(read_table(spark, tables_dir, "spec_rows"))


def composite_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each composite key field as empty, undeclared, ambiguous or ok."""
    return spec_reports.audit_composite_keys(read_table(spark, tables_dir, "spec_rows"))


def lineage_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the fraction of directly mapped columns that trace back to staging, per record type."""
    return spec_reports.compute_lineage_coverage(
        read_table(spark, tables_dir, "spec_rows")
    )


def near_miss_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest upstream columns for unmatched output columns by fuzzy name matching."""
    return near_misses.find_near_miss_columns(
        read_table(spark, tables_dir, "spec_rows")
    )


def suggest_missing_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict a type family for each untyped or held-out column using a model trained on column names."""
    spec_rows = read_table(spark, tables_dir, "spec_rows")
    return type_suggestions.suggest_types(
        spec_rows, new_folder(spark, "type-suggestions")
    )
