"""Recover the write order of a table's rows, which Spark doesn't preserve on read."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from feedtrace.operators.skew import lookup_join, with_running_totals
from feedtrace.workspace import materialize

_ROW_LOCATION_COLUMNS = ["_metadata.file_path", "_metadata.row_index"]


def with_stored_position(df: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` with each row's zero-based ``position``, ordered by Parquet file number and row index.

    Input that isn't read directly from Parquet is first materialized in its current order.
    """
    try:
        rows = df.select(*columns, *_ROW_LOCATION_COLUMNS)
    except AnalysisException:
        rows = materialize(df.select(*columns)).select(*columns, *_ROW_LOCATION_COLUMNS)
    # File numbers are padded to five digits but can be longer, so sort by path length first.
    file_counts = (
        rows.groupBy("file_path").count().withColumn("digits", length("file_path"))
    )
    end_offsets = with_running_totals(
        materialize(file_counts), [], ["digits", "file_path"], end=col("count")
    )
    start_offsets = materialize(
        end_offsets.selectExpr("file_path", "end - count AS file_start")
    )
    return lookup_join(rows, start_offsets, ["file_path"]).selectExpr(
        "file_start + row_index AS position", *columns
    )
