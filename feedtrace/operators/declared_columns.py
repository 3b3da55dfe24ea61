"""Parse CSV records into typed rows. Cells that can't be cast losslessly are reported as invalid."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    get,
    lit,
    size,
    try_to_date,
    when,
    year,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
)

from feedtrace.functions.arrays import with_pushdown_barrier, make_struct
from feedtrace.functions.csv_text import is_well_quoted, split_nullable_cells
from feedtrace.functions.text import is_full_match

ISO_DATE = "yyyy-MM-dd"
# Error codes for invalid records.
BAD_QUOTING = "bad_quoting"
WRONG_CELL_COUNT = "wrong_cell_count"
BAD_CELL = "bad_cell"


@dataclass(frozen=True)
class DeclaredColumn:
    """A column definition: its header ``name``, Spark ``type`` and, for dates, input ``format``."""

    name: str
    type: DataType
    format: str = ISO_DATE

    def value(self, cell: Column) -> Column:
        """Cast the cell, or return null if invalid (e.g. space-padded number, excess scale or wrong date format)."""
        if isinstance(self.type, DateType):
            parsed = try_to_date(cell, self.format)
            return when(
                (date_format(parsed, self.format) == cell)
                & year(parsed).between(1, 9999),
                parsed,
            )
        if isinstance(self.type, DecimalType):
            cell = when(
                is_full_match(
                    cell, rf"[+-]?[0-9]++(?:\.[0-9]{{0,{self.type.scale}}}+0*+)?"
                ),
                cell,
            )
        elif isinstance(self.type, IntegralType):
            cell = when(is_full_match(cell, "[+-]?[0-9]++"), cell)
        return cell if isinstance(self.type, StringType) else cell.try_cast(self.type)


def parse_declared_columns(
    schema: str, date_formats: dict[str, str] | None = None
) -> list[DeclaredColumn]:
    """Parse a DDL schema such as ``id bigint, opened date``, using ``date_formats`` for non-ISO date columns."""
    fields = StructType.fromDDL(schema)
    formats = date_formats or {}
    if unknown := formats.keys() - {
        field.name for field in fields if isinstance(field.dataType, DateType)
    }:
        raise ValueError(
            f"Formats are given for columns that aren't dates: {', '.join(sorted(unknown))}."
        )
    return [
        DeclaredColumn(field.name, field.dataType, formats.get(field.name, ISO_DATE))
        for field in fields
    ]


def parse_typed_records(
    records: DataFrame, header: Sequence[str], columns: Sequence[DeclaredColumn]
) -> DataFrame:
    """Parse each ``record``'s declared columns into a ``row`` struct, with any error code in ``problem``.

    An unquoted empty cell is null; a quoted one is an empty string in string columns and null otherwise. The first
    declared column with an invalid value is reported in ``bad_column`` and ``bad_cell``. Undeclared columns are
    dropped, and duplicate header names resolve to the last occurrence. Raises ``ValueError`` if a non-empty header
    is missing a declared column.
    """
    header_indexes = {name: index for index, name in enumerate(header)}
    if header and (
        missing := [
            column.name for column in columns if column.name not in header_indexes
        ]
    ):
        raise ValueError(
            f"The header lacks these declared columns: {', '.join(missing)}."
        )
    cells = {
        column.name: get("cells", header_indexes.get(column.name, 0))
        for column in columns
    }
    row = make_struct(
        **{column.name: column.value(cells[column.name]) for column in columns}
    )
    cast_errors = (
        when(
            (cell != "") & col("row")[name].isNull(),
            make_struct(column=lit(name), cell=cell),
        )
        for name, cell in cells.items()
    )
    problem = (
        when(~is_well_quoted(col("record")), BAD_QUOTING)
        .when(size("cells") != len(header), WRONG_CELL_COUNT)
        .when(col("misfit").isNotNull(), BAD_CELL)
    )
    return (
        records.withColumn(
            "cells", with_pushdown_barrier(split_nullable_cells(col("record")))
        )
        .withColumn("row", with_pushdown_barrier(row))
        .withColumn("misfit", coalesce(*cast_errors))
        .withColumn("problem", problem)
        .selectExpr(
            *records.columns,
            "row",
            "problem",
            "misfit.column AS bad_column",
            "misfit.cell AS bad_cell",
        )
    )
