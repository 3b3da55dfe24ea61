"""Apply one namespace's spec to a staging table of any size.

:mod:`feedtrace.operators.data_files` does the same for many small files at once. Here the table has a single schema,
so the spec becomes a projection: there is no shuffle, types are preserved, and unmapped columns are pruned from the
scan. Only that table's spec is collected to the driver, and it is no larger than the schemas it defines.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, col, lit, max_by, posexplode, when

from feedtrace.functions.stages import OUTPUT
from feedtrace.functions.text import WHITE_SPACE, column_named
from feedtrace.operators.data_files import KEY_SEPARATOR, compare_column_names
from feedtrace.operators.spec_model import in_stage, is_direct, is_key_row, named_rows

# Maps a record type's columns, in order, to a join condition (composite key) or None (direct column).
ColumnMapping = Mapping[str, str | None]


def get_column_mappings(spec: DataFrame, namespace: str) -> dict[int, ColumnMapping]:
    """Return the direct columns and composite keys of each record type in a namespace's output spec."""
    last_condition = max_by("join_condition", when(is_key_row(), col("ordinal")))
    columns_df = (
        named_rows(spec)
        .filter(
            (col("namespace") == namespace)
            & in_stage(OUTPUT)
            & col("rec_type").isNotNull()
        )
        .filter(is_direct() | is_key_row())
        .groupBy("rec_type", "column_name")
        .agg(F.min("ordinal").alias("position"), last_condition)
    )
    mappings: dict[int, dict[str, str | None]] = {}
    for rec_type, name, _, condition in sorted(
        columns_df.collect(), key=lambda row: row.position
    ):
        mappings.setdefault(rec_type, {})[name] = condition
    return mappings


def parse_key_fields(condition: str) -> list[str]:
    return [field.strip(WHITE_SPACE) for field in condition.split(",")]


def _build_composite_key(
    table: DataFrame, fields: Sequence[str], separator: str
) -> Column:
    if not set(fields) <= set(table.columns):
        return lit(None).cast("string")
    return array_join(
        array(*(column_named(field).cast("string") for field in fields)), separator, ""
    )


def map_table(
    table: DataFrame, mapping: ColumnMapping, separator: str = KEY_SEPARATOR
) -> DataFrame:
    """Project a table onto its directly mapped columns and composite keys.

    Direct columns missing from the table are omitted, and a composite key is null if the table lacks any of its fields.
    """
    projection = [
        (
            _build_composite_key(table, parse_key_fields(condition), separator).alias(
                name
            )
            if condition
            else column_named(name)
        )
        for name, condition in mapping.items()
        if condition or name in table.columns
    ]
    return table.select(*projection)


def detect_table_drift(
    table: DataFrame, spec: DataFrame, namespace: str, dataset: str
) -> DataFrame:
    """Report the table's matching, missing and extra columns relative to a dataset's spec, without reading its rows."""
    actual_df = table.sparkSession.range(1).select(
        lit(namespace).alias("namespace"),
        lit(dataset).alias("dataset"),
        posexplode(lit(table.columns)).alias("index", "column_name"),
    )
    return compare_column_names(
        actual_df,
        spec.filter((col("namespace") == namespace) & (col("dataset") == dataset)),
    )
