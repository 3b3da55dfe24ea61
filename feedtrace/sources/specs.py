"""Readers that parse mapping specs from either CSV layout into the ``spec_rows`` schema.

The long layout has one data row per column. The wide layout has the column names in the header; the output spec
follows it with a row of record types and a row of declared types, while other specs have only the declared types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    arrays_overlap,
    arrays_zip,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract,
    size,
    transform,
    when,
)

from feedtrace.functions.arrays import bind, with_pushdown_barrier, make_struct
from feedtrace.functions.csv_text import (
    cell_at,
    has_header,
    parse_header,
    last_index,
    split_cells,
    split_records,
)
from feedtrace.functions.stages import OUTPUT
from feedtrace.functions.text import anchor_pattern, empty_to_null, is_full_match
from feedtrace.sources.csv_files import (
    extract_data_records,
    explode_data_rows,
    read_text_files,
    with_header,
)

# Headers of the long layout. One name header is required (the first takes precedence); the rest are optional.
NAME_HEADERS = ["Column Name", "Column_name"]
OPTIONAL_HEADERS = {
    "data_type": "Data Type",
    "rec_type": "Rec_type",
    "mapping": "Mapping",
    "join_condition": "Join Condition",
    "details": "Details",
}

_RECORD_TYPE_PATTERN = r" *\d{1,9} *"


def read_spec_folder(
    spark: SparkSession, folder: str, layout: str = "long"
) -> DataFrame:
    """Read ``<folder>/<namespace>/<dataset>.csv`` files into the schema of the ``spec_files`` table."""
    files = read_text_files(spark, folder, "csv")
    return files.select(
        "file_id", "namespace", "dataset", lit(layout).alias("layout"), "body"
    )


def _has_name_header(header: Column) -> Column:
    return arrays_overlap(header, lit(NAME_HEADERS))


def filter_long_files(spec_files: DataFrame) -> DataFrame:
    """Return the long-layout files that have a name header, with a ``header`` column added."""
    return with_header(spec_files.filter(col("layout") == "long")).filter(
        _has_name_header(col("header"))
    )


def filter_wide_files(spec_files: DataFrame) -> DataFrame:
    """Return the wide-layout files that have a header."""
    return spec_files.filter((col("layout") == "wide") & has_header(col("body")))


def validate_long_files(spec_files: DataFrame) -> DataFrame:
    """Check whether each long-layout file can be loaded.

    Adds ``status``, ``row_count``, ``bad_rows`` and ``first_bad_row`` (rows with a non-numeric record type) and
    ``absent_headers``. Each file is validated within its own row, so there is no shuffle.
    """
    body = col("body")
    header = col("header")
    row_stats = col("rows")

    def find_invalid_row_numbers(records: Column, index: Column) -> Column:
        def is_valid(csv_record: Column) -> Column:
            return is_full_match(
                get(split_cells(csv_record), index), _RECORD_TYPE_PATTERN
            )

        row_numbers = transform(
            records, lambda record, i: when(is_valid(record), None).otherwise(i + 1)
        )
        return when(index.isNotNull(), array_compact(row_numbers)).otherwise(array())

    def compute_row_stats(records: Column) -> Column:
        index = last_index(header, OPTIONAL_HEADERS["rec_type"])
        return make_struct(
            count=size(records),
            bad=bind(index, lambda idx: find_invalid_row_numbers(records, idx)),
        )

    files_with_stats = (
        spec_files.filter(col("layout") == "long")
        .withColumn(
            "header",
            with_pushdown_barrier(
                when(has_header(body), parse_header(body)).otherwise(array())
            ),
        )
        .withColumn(
            "rows",
            with_pushdown_barrier(bind(extract_data_records(body), compute_row_stats)),
        )
    )
    status = (
        when(size(header) == 0, "no_header")
        .when(~_has_name_header(header), "no_name_header")
        .when(size(row_stats["bad"]) > 0, "bad_rec_type")
        .when(row_stats["count"] == 0, "no_rows")
        .otherwise("ok")
    )
    return files_with_stats.select(
        *spec_files.columns,
        status.alias("status"),
        row_stats["count"].cast("bigint").alias("row_count"),
        size(row_stats["bad"]).cast("bigint").alias("bad_rows"),
        get(row_stats["bad"], 0).alias("first_bad_row"),
        array_except(lit(list(OPTIONAL_HEADERS.values())), header).alias(
            "absent_headers"
        ),
    )


def _get_cell_indexes(header: Column) -> dict[str, Column]:
    """Map each spec column to its cell index in a long-layout header."""
    return {
        "column_name": coalesce(*(last_index(header, title) for title in NAME_HEADERS)),
        **{name: last_index(header, title) for name, title in OPTIONAL_HEADERS.items()},
    }


def _build_spec_columns() -> list[Column]:
    """Build the spec columns from a row's ``cells`` and its file's indexes from :func:`_get_cell_indexes`."""
    cells = {
        name: cell_at(col("cells"), col(name))
        for name in ["column_name", *OPTIONAL_HEADERS]
    }
    cells["rec_type"] = regexp_extract(
        cells["rec_type"], anchor_pattern(r" *(\d+) *"), 1
    ).try_cast("int")
    return [cell.alias(name) for name, cell in cells.items()]


def long_spec_rows(spec_files: DataFrame) -> DataFrame:
    """Return one spec row per data row of each long-layout file with a name header.

    Missing headers, empty cells and non-numeric record types become null; use
    :func:`parse_and_validate_long_rows` to reject invalid files instead.
    """
    indexes = _get_cell_indexes(col("header"))
    rows = explode_data_rows(
        filter_long_files(spec_files).withColumns(indexes),
        "namespace",
        "dataset",
        *indexes,
    )
    return rows.select(
        "namespace", "dataset", col("row_no").alias("ordinal"), *_build_spec_columns()
    )


def parse_and_validate_long_rows(spec_files: DataFrame) -> DataFrame:
    """Parse and validate long-layout files in one pass, returning spec rows with ``file_id`` and ``problem``.

    ``problem`` is null or one of the rejection statuses of :func:`validate_long_files`. A file with no data rows or no
    usable header produces one row with a null ``ordinal``.
    """
    body = col("body")
    indexes = _get_cell_indexes(col("header"))
    file_cols = ["file_id", "namespace", "dataset"]
    header_error = when(isnull("header"), "no_header").when(
        isnull("column_name"), "no_name_header"
    )
    records = posexplode_outer(
        when(header_error.isNull(), extract_data_records(body))
    ).alias("index", "record")
    rows = (
        spec_files.filter(col("layout") == "long")
        .withColumn(
            "header", with_pushdown_barrier(when(has_header(body), parse_header(body)))
        )
        .withColumns(indexes)
        .withColumn("problem", header_error)
        .select(*file_cols, *indexes, "problem", records)
        .withColumn("cells", with_pushdown_barrier(split_cells(col("record"))))
    )
    is_numeric = is_full_match(
        get("cells", col("rec_type")), _RECORD_TYPE_PATTERN
    ).eqNullSafe(True)
    error = coalesce(
        "problem",
        when(isnotnull("index") & isnotnull("rec_type") & ~is_numeric, "bad_rec_type"),
    )
    return rows.select(
        *file_cols,
        (col("index") + 1).alias("ordinal"),
        *_build_spec_columns(),
        error.alias("problem"),
    )


def wide_spec_rows(spec_files: DataFrame) -> DataFrame:
    """Unpivot each wide-layout file into one spec row per header cell, for any number of columns.

    ``rec_type_text`` preserves the record type's four digits as written, for use in dataset names.
    """
    is_output = col("dataset") == OUTPUT

    def parse_columns(records: Column) -> Column:
        names = split_cells(get(records, 0))
        record_types = split_cells(coalesce(when(is_output, get(records, 1)), lit("")))
        types = split_cells(
            coalesce(get(records, when(is_output, 2).otherwise(1)), lit(""))
        )
        return arrays_zip(
            names.alias("name"), record_types.alias("record_type"), types.alias("type")
        )

    columns = filter_wide_files(spec_files).select(
        "namespace",
        "dataset",
        posexplode(bind(split_records(col("body")), parse_columns)).alias(
            "index", "cells"
        ),
    )
    rec_type_text = empty_to_null(
        regexp_extract("cells.record_type", anchor_pattern(r" *(\d{4}) *"), 1)
    )
    return columns.filter(col("cells.name").isNotNull()).select(
        "namespace",
        "dataset",
        (col("index") + 1).alias("ordinal"),
        empty_to_null(col("cells.name")).alias("column_name"),
        empty_to_null(col("cells.type")).alias("data_type"),
        rec_type_text.cast("int").alias("rec_type"),
        *(
            lit(None).cast("string").alias(name)
            for name in ["mapping", "join_condition", "details"]
        ),
        rec_type_text.alias("rec_type_text"),
    )
