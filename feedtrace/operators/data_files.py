"""Apply specs to the data files they describe, and compare those files.

``files`` uses the schema of the ``data_files`` table. Every file has its own header, so results are in long format
(one row per cell) or positional (one array per row). Column names are resolved to cell indexes once per file, before
its rows are split, so cell values never pass through a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    forall,
    get,
    inline,
    lit,
    max_by,
    nullif,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from feedtrace.functions.arrays import (
    with_pushdown_barrier,
    make_struct,
    collect_sorted_set,
)
from feedtrace.functions.csv_text import (
    cell_at,
    has_header,
    index_by_name,
    join_cells,
    last_index,
    last_indexes,
    split_cells,
)
from feedtrace.functions.data_types import (
    NUMBER,
    cell_validation_rule,
    satisfies_rule,
    normalise_type,
    is_number_above,
)
from feedtrace.functions.stages import BASE_STAGING, OUTPUT, STAGING, format_stage_name
from feedtrace.functions.text import split_comma_list, empty_to_null, is_full_match
from feedtrace.operators.skew import lookup_join
from feedtrace.operators.spec_model import (
    get_composite_keys,
    in_stage,
    is_direct,
    named_rows,
)
from feedtrace.operators.transfer import FILTER_COLUMN, FILTER_THRESHOLD
from feedtrace.sources.csv_files import (
    extract_data_records,
    explode_data_rows,
    with_header,
)

KEY_SEPARATOR = "|"

_FILE_KEY = ["namespace", "dataset"]


def _filter_base_and_output_files(files: DataFrame) -> DataFrame:
    return files.where(col("dataset").isin(BASE_STAGING, OUTPUT))


def get_paired_namespaces(files: DataFrame) -> DataFrame:
    """Return the namespaces that have both a base staging file and an output file."""
    has_both = bool_or(in_stage(STAGING)) & bool_or(in_stage(OUTPUT))
    return (
        _filter_base_and_output_files(files)
        .groupBy("namespace")
        .agg(has_both.alias("has_both"))
        .where("has_both")
        .drop("has_both")
    )


def get_paired_files(files: DataFrame) -> DataFrame:
    """Return the base staging and output files of each namespace that has both."""
    return _filter_base_and_output_files(files).join(
        get_paired_namespaces(files), "namespace", "semi"
    )


def _records_with_placeholder() -> Column:
    """Return the data records plus an empty placeholder, so that header-only files still yield their columns."""
    return array_append(extract_data_records(col("body")), "")


def _select_cells(indexes: Column | str) -> Column:
    """Select the current row's cells at the given indexes."""
    return transform(indexes, lambda index: cell_at(col("cells"), index))


def preview_files(files: DataFrame, max_rows: int = 5) -> DataFrame:
    """Return the first data rows of each file, truncated or padded to the header's column count."""
    first_records = F.slice(extract_data_records(col("body")), 1, max_rows)
    return explode_data_rows(
        with_header(files), "file_id", "header", records=first_records
    ).select(
        "file_id",
        "row_no",
        col("header").alias("column_names"),
        _select_cells(sequence(lit(0), size("header") - 1)).alias("cells"),
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer each column's pandas dtype (``int64``, ``float64``, ``bool`` or ``object``) from all of its cells."""
    rows = explode_data_rows(
        with_header(files), *_FILE_KEY, "header", records=_records_with_placeholder()
    )
    name = col("column.header")
    cell = empty_to_null(col("column.cells"))
    cell_type = (
        when(cell.isNull(), "missing")
        .when(
            is_full_match(cell, NUMBER),
            when(is_full_match(cell, r"[+-]?\d{1,18}"), "integer").otherwise("number"),
        )
        .when(is_full_match(cell, "(?i:true|false)"), "boolean")
        .otherwise("text")
    )

    def count_cells(*cell_types: str) -> Column:
        return count_if(col("kind").isin(*cell_types))

    row_count = count("*") - 1
    inferred_type = (
        when(row_count == 0, "object")
        .when(count_cells("integer") == row_count, "int64")
        .when(count_cells("boolean", "text") == 0, "float64")
        .when(count_cells("boolean") == row_count, "bool")
        .otherwise("object")
    )
    return (
        rows.select(
            *_FILE_KEY,
            posexplode(arrays_zip("header", "cells")).alias("index", "column"),
        )
        .where(name.isNotNull())
        .withColumn("kind", cell_type)
        .groupBy(
            *_FILE_KEY,
            (col("index") + 1).alias("ordinal"),
            empty_to_null(name).alias("column_name"),
        )
        .agg(inferred_type.alias("inferred_type"))
    )


def compare_column_names(actual: DataFrame, spec: DataFrame) -> DataFrame:
    """Classify columns as present, missing or undeclared. ``actual`` has ``namespace, dataset, index, column_name``."""
    spec_ordinal = F.min("ordinal")
    file_ordinal = F.min("index") + 1
    status = (
        when(file_ordinal.isNull(), "missing")
        .when(spec_ordinal.isNull(), "undeclared")
        .otherwise("present")
    )
    return (
        named_rows(
            actual.unionByName(
                spec.select(*_FILE_KEY, "column_name", "ordinal"),
                allowMissingColumns=True,
            )
        )
        .groupBy(*_FILE_KEY, "column_name")
        .agg(
            spec_ordinal.alias("declared_ordinal"),
            file_ordinal.alias("file_ordinal"),
            status.alias("status"),
        )
    )


def detect_schema_drift(files: DataFrame, spec: DataFrame) -> DataFrame:
    """Compare the file header with the spec for each dataset that has both."""
    headers = with_header(files).select(
        *_FILE_KEY, posexplode("header").alias("index", "column_name")
    )
    common_datasets = (
        files.where(has_header(col("body")))
        .select(*_FILE_KEY)
        .join(spec.select(*_FILE_KEY).distinct(), _FILE_KEY)
    )
    return lookup_join(
        compare_column_names(headers, spec), common_datasets, _FILE_KEY, "semi"
    )


def _resolve_column_indexes(columns: DataFrame, files: DataFrame) -> DataFrame:
    """Resolve each ``column_name`` to a ``file_id`` and header ``index``, dropping ``namespace`` and ``dataset``.

    Columns missing from the file are omitted. Duplicate header names resolve to the last occurrence.
    """
    indexes = explode(index_by_name(col("header"))).alias("column_name", "index")
    headers = with_header(files).select("file_id", *_FILE_KEY, indexes)
    # Hint a sort-merge join: Spark would estimate size from the compressed source files and broadcast too many headers.
    return lookup_join(
        columns, headers.hint("merge"), [*_FILE_KEY, "column_name"]
    ).drop(*_FILE_KEY)


def _extract_cells(
    files: DataFrame, resolved: DataFrame, records: Column | None = None
) -> DataFrame:
    """Return one row per resolved column and data row, with ``namespace``, ``dataset``, ``row_no`` and ``cell``."""
    file_columns = resolved.groupBy("file_id").agg(
        collect_list(struct(*resolved.drop("file_id").columns)).alias("wanted")
    )
    rows = explode_data_rows(
        files.join(file_columns, "file_id"), *_FILE_KEY, "wanted", records=records
    )
    cells = arrays_zip("wanted", _select_cells("wanted.index").alias("cell"))
    return (
        rows.select(*_FILE_KEY, "row_no", inline(cells))
        .select(*_FILE_KEY, "row_no", "wanted.*", "cell")
        .drop("index")
    )


def _map_output_spec_to_staging(spec: DataFrame) -> DataFrame:
    """Return the named output spec rows, with ``dataset`` set to the staging dataset for their record type."""
    return (
        named_rows(spec)
        .where(in_stage(OUTPUT))
        .withColumn("dataset", format_stage_name(STAGING, col("rec_type")))
    )


def apply_direct_mapping(files: DataFrame, spec: DataFrame) -> DataFrame:
    """Return the unmodified staging cells for directly mapped columns."""
    direct_columns = (
        _map_output_spec_to_staging(spec)
        .where(is_direct())
        .select(*_FILE_KEY, "column_name", "rec_type")
        .distinct()
    )
    staging = files.where(in_stage(STAGING))
    cells = _extract_cells(staging, _resolve_column_indexes(direct_columns, staging))
    return cells.select("namespace", "rec_type", "row_no", "column_name", "cell")


def apply_composite_keys(
    files: DataFrame, spec: DataFrame, separator: str = KEY_SEPARATOR
) -> DataFrame:
    """Compute the composite keys of each staging row, and count the rows in the file that share each value.

    A key is null if any of its field names is empty or missing from the file's header.
    """
    key_definition = make_struct(
        column_name=col("column_name"), fields=split_comma_list(col("join_condition"))
    )
    keys = (
        get_composite_keys(_map_output_spec_to_staging(spec), "rec_type")
        .groupBy(*_FILE_KEY, "rec_type")
        .agg(collect_list(key_definition).alias("keys"))
    )

    def resolve_key(key: Column) -> Column:
        indexes = transform(
            key["fields"],
            lambda field: try_element_at("index_of", empty_to_null(field)),
        )
        return make_struct(column_name=key["column_name"], indexes=indexes)

    def evaluate_key(key: Column) -> Column:
        is_resolved = forall(key["indexes"], lambda index: index.isNotNull())
        value = when(
            is_resolved, array_join(_select_cells(key["indexes"]), separator, "")
        )
        return make_struct(column_name=key["column_name"], key_value=value)

    staging = with_header(files.where(in_stage(STAGING)).join(keys, _FILE_KEY))
    keyed_files = staging.withColumn(
        "index_of", with_pushdown_barrier(index_by_name(col("header")))
    )
    rows = explode_data_rows(
        keyed_files,
        "namespace",
        "rec_type",
        transform("keys", resolve_key).alias("keys"),
    )
    group_cols = ["namespace", "rec_type", "column_name"]
    # Each window partition is bounded by the rows of a single file.
    key_count = nullif(
        count("key_value").over(Window.partitionBy("key_value", *group_cols)), lit(0)
    )
    key_values = rows.select(
        "namespace", "rec_type", "row_no", inline(transform("keys", evaluate_key))
    )
    return key_values.select(
        *group_cols, "row_no", "key_value", key_count.alias("shared_by")
    )


def check_declared_types(files: DataFrame, spec: DataFrame) -> DataFrame:
    """Count type violations for each column whose declared type has a validation rule."""
    column_rules = (
        _resolve_column_indexes(named_rows(spec), files)
        .groupBy("file_id", "index", "column_name")
        .agg(normalise_type(max_by("data_type", "ordinal")).alias("declared_type"))
        .withColumn(
            "rule", with_pushdown_barrier(cell_validation_rule(col("declared_type")))
        )
        .where(col("rule.kind").isNotNull())
    )
    is_invalid = col("cell").isNotNull() & ~satisfies_rule(col("cell"), col("rule"))
    return (
        _extract_cells(files, column_rules, _records_with_placeholder())
        .withColumn("bad_row", when(is_invalid, col("row_no")))
        .groupBy(*_FILE_KEY, "column_name", "declared_type")
        .agg(
            count("cell").alias("checked"),
            count("bad_row").alias("violations"),
            F.min("bad_row").alias("first_bad_row"),
        )
    )


def union_by_name(files: DataFrame) -> DataFrame:
    """Union each namespace's files. ``cells`` is ordered by their sorted column names, with null for missing ones."""
    names = (
        with_header(files)
        .select("namespace", explode("header").alias("name"))
        .where(col("name") != "")
    )
    merged_headers = names.groupBy("namespace").agg(
        collect_sorted_set("name").alias("names")
    )
    joined = with_header(lookup_join(files, merged_headers, ["namespace"], "left"))
    indexes = last_indexes(col("header"), coalesce("names", array()))
    return explode_data_rows(joined, *_FILE_KEY, indexes.alias("indexes")).select(
        *_FILE_KEY,
        "row_no",
        size("indexes").alias("column_count"),
        _select_cells("indexes").alias("cells"),
    )


def compare_file_pairs(
    files: DataFrame, source: str = BASE_STAGING, target: str = OUTPUT
) -> DataFrame:
    """Return each source file that has a target in its namespace, with common, source-only and target-only columns."""
    names = array_remove(col("header"), "")
    targets = with_header(files.where(col("dataset") == target)).select(
        "namespace", names.alias("target_names")
    )
    pairs = with_header(
        files.where(col("dataset") == source).join(targets, "namespace")
    )
    return pairs.withColumns(
        {
            "common_columns": array_intersect(names, "target_names"),
            "input_only": array_except(names, "target_names"),
            "output_only": array_except("target_names", names),
        }
    ).withColumn("filtered", array_contains("common_columns", FILTER_COLUMN))


def transfer_pairs(pairs: DataFrame) -> DataFrame:
    """Project each pair's CSV ``body`` to its common columns, and count ``rows_in`` and ``rows_out``.

    Rows must pass the value filter where it applies. A pair with no common columns yields no rows and a null body.
    """
    header, common, filter_index, lines = map(
        col, ["header", "common_columns", "filter_index", "lines"]
    )
    has_common = size(common) > 0

    def passes_filter(cells: Column) -> Column:
        return has_common & (
            filter_index.isNull()
            | is_number_above(cell_at(cells, filter_index), FILTER_THRESHOLD)
        )

    def format_line(cells: Column) -> Column:
        return when(
            passes_filter(cells),
            join_cells(transform("indexes", lambda index: get(cells, index))),
        )

    index_columns = {
        "indexes": last_indexes(header, common),
        "filter_index": when(col("filtered"), last_index(header, FILTER_COLUMN)),
    }
    output_lines = transform(
        transform(extract_data_records(col("body")), split_cells), format_line
    )
    return (
        pairs.withColumns(index_columns)
        .withColumn("lines", with_pushdown_barrier(output_lines))
        .select(
            "namespace",
            common,
            "input_only",
            "output_only",
            "filtered",
            size(lines).cast("bigint").alias("rows_in"),
            size(array_compact(lines)).cast("bigint").alias("rows_out"),
            when(has_common, concat_ws("\n", join_cells(common), lines, lit(""))).alias(
                "body"
            ),
        )
    )
