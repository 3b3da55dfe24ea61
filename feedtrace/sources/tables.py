"""Readers for the input tables, stored as ``<name>.parquet`` (a file or a folder) under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedtrace.schemas import TABLES

# Tables with a whole file in each row, which are far more expensive to parse than to read.
_DOCUMENT_TABLES = {"spec_files", "data_files", "schema_docs", "event_bundles"}


def table_path(tables_dir: str, name: str) -> str:
    return f"{str(tables_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job.

    Document tables are rebalanced to avoid skew: they compress so well that one input split can hold most of the work.
    """
    df = spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))
    return df.hint("rebalance") if name in _DOCUMENT_TABLES else df
