"""Dataset and column metadata derived from a spec table, for any number of namespaces and record types.

Each record type flows from its staging dataset through an optional transpose into an intermediate, and all
intermediates make up the output. Intermediates have no spec of their own: they contain the output columns of
their record type.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, max_by, when

from feedtrace.functions.arrays import any_of
from feedtrace.functions.stages import (
    INTERMEDIATE,
    OUTPUT,
    STAGING,
    TRANSPOSE,
    is_stage,
    format_stage_name,
    record_type_of,
)
from feedtrace.operators.skew import lookup_join

# The mapping value for a column that is copied unchanged. It must match exactly.
DIRECT_MAPPING = "Direct Mapping"


# Building an expression takes many JVM calls, so the expressions shared by all reports are cached.
@cache
def in_stage(template: str) -> Column:
    return is_stage(col("dataset"), template)


@cache
def is_direct() -> Column:
    return col("mapping").eqNullSafe(DIRECT_MAPPING)


@cache
def has_join_condition() -> Column:
    return col("join_condition").isNotNull() & (col("join_condition") != "")


@cache
def is_key_row() -> Column:
    """Check whether the row declares a composite key. A null mapping is treated as not direct."""
    return has_join_condition() & ~is_direct()


def named_rows(spec: DataFrame) -> DataFrame:
    """Filter to rows with a non-empty ``column_name``, as only these can appear in lineage."""
    return spec.filter(col("column_name") != "")


@cache
def _record_type() -> Column:
    """Return the record type as a string: ``rec_type`` for output rows, otherwise parsed from the dataset name."""
    declared_record_type = col("rec_type").cast("string")
    return (
        when(in_stage(OUTPUT), declared_record_type)
        .otherwise(record_type_of(col("dataset")))
        .alias("record_type")
    )


def with_intermediates(spec: DataFrame, record_type_col: str = "rec_type") -> DataFrame:
    """Duplicate each output row that has a record type into that type's intermediate dataset."""
    intermediate = when(
        in_stage(OUTPUT), format_stage_name(INTERMEDIATE, col(record_type_col))
    )
    return spec.withColumn("dataset", explode(array("dataset", intermediate))).filter(
        col("dataset").isNotNull()
    )


def get_composite_keys(spec: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Return the last key row's ``ordinal`` and ``join_condition`` per dataset, column and ``extra_group_cols``."""
    grouped_keys = (
        named_rows(spec)
        .filter(is_key_row())
        .groupBy("namespace", "dataset", *extra_group_cols, "column_name")
    )
    return grouped_keys.agg(
        F.max("ordinal").alias("ordinal"),
        max_by("join_condition", "ordinal").alias("join_condition"),
    )


def get_intermediates(spec: DataFrame) -> DataFrame:
    """Return one row per ``namespace`` and ``intermediate``."""
    record_types = spec.filter(in_stage(OUTPUT) & col("rec_type").isNotNull()).select(
        "namespace", "rec_type"
    )
    return record_types.distinct().select(
        "namespace",
        format_stage_name(INTERMEDIATE, col("rec_type")).alias("intermediate"),
    )


def summarize_record_type_stages(spec: DataFrame) -> DataFrame:
    """Flag which stages have rows for each ``namespace`` and ``record_type``."""
    return spec.groupBy("namespace", _record_type()).agg(
        any_of(in_stage(STAGING)).alias("has_staging"),
        any_of(in_stage(TRANSPOSE)).alias("has_transpose"),
        any_of(in_stage(OUTPUT)).alias("has_intermediate"),
    )


def trace_column_paths(spec: DataFrame) -> DataFrame:
    """Trace each column through its record type's stages, with one row per ``namespace, record_type, column_name``.

    ``in_staging``, ``in_transpose`` and ``in_output`` flag which specs list the column, and the ``has_`` columns
    flag which stages the record type has. ``source`` is the intermediate's upstream dataset, and ``in_source``
    flags whether it lists the column. The remaining fields describe the column's spec rows at each stage.
    ``record_type`` is null for output rows without one.

    A single aggregation replaces a join per pair of stages, and the optimizer prunes unused aggregates.
    """
    named_spec = named_rows(spec)
    is_staging = in_stage(STAGING)
    is_transpose = in_stage(TRANSPOSE)
    is_output = in_stage(OUTPUT)
    ordinal = col("ordinal")
    columns_df = named_spec.groupBy("namespace", _record_type(), "column_name").agg(
        any_of(is_staging).alias("in_staging"),
        any_of(is_transpose).alias("in_transpose"),
        any_of(is_output).alias("in_output"),
        any_of(is_output & is_direct()).alias("is_direct"),
        F.min(when(is_output, ordinal)).alias("first_ordinal"),
        any_of(is_transpose & is_key_row()).alias("is_transpose_key"),
        any_of(is_output & is_key_row()).alias("is_output_key"),
        max_by("data_type", when(is_staging, ordinal)).alias("staging_type"),
        max_by("data_type", when(is_transpose, ordinal)).alias("transpose_type"),
        max_by("data_type", when(is_output, ordinal)).alias("output_type"),
    )
    paths = lookup_join(
        columns_df,
        summarize_record_type_stages(named_spec),
        ["namespace", "record_type"],
        "left",
    ).fillna(False)
    record_type = col("record_type")
    has_transpose = col("has_transpose")
    return paths.withColumns(
        {
            "source": when(
                has_transpose, format_stage_name(TRANSPOSE, record_type)
            ).otherwise(format_stage_name(STAGING, record_type)),
            "in_source": when(has_transpose, col("in_transpose")).otherwise(
                col("in_staging")
            ),
        }
    )
