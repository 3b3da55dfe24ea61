"""Jobs and reports on data files and JSON schema documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedtrace.functions.stages import STAGING
from feedtrace.operators import data_files
from feedtrace.operators.spec_model import in_stage
from feedtrace.plans import data_lineage, transfers
from feedtrace.sources.schema_docs import flatten_keys, merge_document_keys
from feedtrace.sources.tables import read_table
from feedtrace.workspace import new_folder


def _read_files_and_spec(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "data_files"), read_table(
        spark, tables_dir, "spec_rows"
    )


def inferred_schema_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer the schema of each staging and output file and publish the schemas as two linked events."""
    files_df = read_table(spark, tables_dir, "data_files")
    return data_lineage.publish_inferred_schemas(
        files_df, new_folder(spark, "inferred-schemas")
    )


def json_schema_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish one lineage event per record type in the merged schema documents, plus one for the output."""
    docs_df = read_table(spark, tables_dir, "schema_docs")
    files_df = read_table(spark, tables_dir, "data_files")
    events_df = data_lineage.publish_document_lineage(
        docs_df, files_df, new_folder(spark, "document-lineage")
    )
    return events_df.select(
        "namespace",
        "job_name",
        "producer",
        "output_dataset",
        "input_datasets",
        "field_names",
    )


def schema_docs_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge each namespace's schema documents into typed columns, with later keys overriding earlier ones."""
    return flatten_keys(
        merge_document_keys(read_table(spark, tables_dir, "schema_docs"))
    ).select(
        "namespace",
        "dataset_name",
        "ordinal",
        "column_name",
        "column_type",
        "slot",
        "overridden",
    )


def schema_flatten_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten the nested schema documents to one row per dataset and column, and export them as JSON."""
    docs_df = read_table(spark, tables_dir, "schema_docs")
    return data_lineage.export_flat_schemas(docs_df, new_folder(spark, "flat-schemas"))


def runtime_lineage_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture the datasets and columns that the schema export reads and writes at runtime, under one parent run."""
    docs_df = read_table(spark, tables_dir, "schema_docs")
    return data_lineage.trace_flat_schema_export(
        docs_df, new_folder(spark, "traced-flat-schemas")
    )


def apply_direct_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the specs' direct mappings, copying staging values unchanged into the intermediate datasets."""
    return transfers.map_direct_columns(
        *_read_files_and_spec(spark, tables_dir), new_folder(spark, "direct-mapping")
    )


def apply_composite_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the declared composite keys from the staging data and report key collisions."""
    return data_files.apply_composite_keys(*_read_files_and_spec(spark, tables_dir))


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect schema drift by comparing each data file's header with its spec."""
    return data_files.detect_schema_drift(*_read_files_and_spec(spark, tables_dir))


def declared_type_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report values in each data file that do not match their declared type."""
    return data_files.check_declared_types(*_read_files_and_spec(spark, tables_dir))


def file_pair_transfer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the columns of each namespace's file pair and transfer the common columns."""
    return transfers.transfer_file_pairs(
        read_table(spark, tables_dir, "data_files"), new_folder(spark, "file-pairs")
    )


def union_staging_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union each namespace's staging files by column name."""
    return data_files.union_by_name(
        read_table(spark, tables_dir, "data_files").filter(in_stage(STAGING))
    )


def file_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the header and first five rows of each data file."""
    return data_files.preview_files(read_table(spark, tables_dir, "data_files"))
