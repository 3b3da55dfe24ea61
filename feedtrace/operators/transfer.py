"""Transfer the columns that an input has in common with an existing output."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from feedtrace.functions.data_types import is_number_above
from feedtrace.functions.text import column_named

# If this column is transferred, keep only the rows where it holds a number above the threshold.
FILTER_COLUMN = "value"
FILTER_THRESHOLD = 10


class ColumnComparison(NamedTuple):
    common: list[str]
    input_only: list[str]
    output_only: list[str]


def compare_columns(source: DataFrame, target: DataFrame) -> ColumnComparison:
    """Compare two schemas by exact column name. Each list preserves the order of the schema it comes from."""
    source_cols = source.columns
    target_cols = target.columns
    return ColumnComparison(
        common=[name for name in source_cols if name in target_cols],
        input_only=[name for name in source_cols if name not in target_cols],
        output_only=[name for name in target_cols if name not in source_cols],
    )


def transfer_columns(source: DataFrame, columns: list[str]) -> DataFrame:
    """Select ``columns`` and, if they include :data:`FILTER_COLUMN`, keep only rows where it exceeds the threshold."""
    selected_df = source.select(*map(column_named, columns))
    if FILTER_COLUMN not in columns:
        return selected_df
    value = column_named(FILTER_COLUMN)
    if isinstance(selected_df.schema[FILTER_COLUMN].dataType, NumericType):
        return selected_df.filter(value > FILTER_THRESHOLD)
    return selected_df.filter(is_number_above(value.cast("string"), FILTER_THRESHOLD))
