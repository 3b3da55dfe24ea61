"""Readers for large CSV files with a single schema and collections of small CSV files with per-file headers.

A collection is a DataFrame with one row per file and the file's text in ``body``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_csv,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
    xxhash64,
)
from pyspark.sql.types import StructType

from feedtrace.functions.arrays import with_pushdown_barrier
from feedtrace.functions.csv_text import (
    has_header,
    parse_header,
    join_cells,
    split_cells,
    split_records,
)
from feedtrace.sources.csv_records import read_records

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and surrounding whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _infer_schema(records: DataFrame, infer_types: bool) -> StructType:
    """Infer the schema of ``records`` with Spark's CSV reader, treating the first record as the header."""
    spark = records.sparkSession
    dataset = getattr(records._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(
        spark.read.options(**CSV_DIALECT, inferSchema=infer_types)._jreader.csv(
            dataset
        ),
        spark,
    ).schema


def read_csv(
    spark: SparkSession, path: str, infer_types: bool = True, multi_line: bool = True
) -> DataFrame:
    """Read CSV with a header, as strings or with inferred types. Type inference takes an extra pass.

    Each file is read in parallel even if cells contain line breaks. If none do, pass ``multi_line=False`` to skip
    record boundary detection. A line with an unpaired quote is logged and read as a separate row.
    """
    reader = spark.read.options(
        **CSV_DIALECT, multiLine=multi_line, inferSchema=infer_types
    )
    parsed = read_records(spark, path, strict=False) if multi_line else None
    if not (parsed and parsed.header):
        return reader.csv(path)
    header_df = spark.range(1, numPartitions=1).select(
        join_cells(lit(parsed.header)).alias("record")
    )
    schema = _infer_schema(
        header_df.union(parsed.records.select("record")) if infer_types else header_df,
        infer_types,
    )
    options = {**CSV_DIALECT, "header": "false"}
    return parsed.records.select(
        from_csv("record", schema.toDDL(), options).alias("row")
    ).select("row.*")


def _list_input_files(df: DataFrame) -> DataFrame:
    """Return the URI of each input file of ``df``, reusing Spark's file listing."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(df._jdf.inputFiles())
    return DataFrame(
        spark._jsparkSession.createDataset(
            uris, jvm.org.apache.spark.sql.Encoders.STRING()
        ).toDF(),
        spark,
    )


def _uri_to_path(uri_column: str) -> Column:
    """Strip the scheme from a file URI and percent-decode it, preserving literal plus signs."""
    escaped = replace(
        regexp_replace(uri_column, r"\A[^/]*/+", ""), lit("+"), lit("%2B")
    )
    return url_decode(escaped).alias("path")


def read_text_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Read ``<namespace>/<dataset>.<extension>`` files under a folder as ``file_id, namespace, dataset, body``.

    Empty files are included so that empty specs can be reported. Spark lists these files but returns no rows for them.
    """
    text_df = spark.read.text(
        folder,
        wholetext=True,
        recursiveFileLookup=True,
        pathGlobFilter=f"*.{extension}",
    )
    bodies = text_df.select(
        _uri_to_path("_metadata.file_path"), col("value").alias("body")
    )
    files = (
        _list_input_files(text_df)
        .select(_uri_to_path("value"))
        .join(bodies, "path", "left")
    )
    path_pattern = rf"([^/]+)/([^/]+)\.{extension}\z"
    return files.select(
        xxhash64("path").alias("file_id"),
        regexp_extract("path", path_pattern, 1).alias("namespace"),
        regexp_extract("path", path_pattern, 2).alias("dataset"),
        "body",
    )


def with_header(files: DataFrame) -> DataFrame:
    """Filter to files that have a header and add its cells as ``header``. Data rows aren't parsed."""
    return files.filter(has_header(col("body"))).withColumn(
        "header", with_pushdown_barrier(parse_header(col("body")))
    )


def extract_data_records(body: Column) -> Column:
    """Return the raw records that follow the header."""
    return F.filter(split_records(body), lambda _, index: index > 0)


def explode_data_rows(
    files: DataFrame, *columns: Column | str, records: Column | None = None
) -> DataFrame:
    """Explode files into one row per data record, with the given ``columns``, a 1-based ``row_no`` and ``cells``.

    ``records`` defaults to all data records in ``body``.
    """
    records = extract_data_records(col("body")) if records is None else records
    records_df = files.select(*columns, with_pushdown_barrier(records).alias("records"))
    names = records_df.columns[:-1]
    return records_df.select(
        *names, posexplode("records").alias("row_index", "record")
    ).select(
        *names,
        (col("row_index") + 1).alias("row_no"),
        with_pushdown_barrier(split_cells(col("record"))).alias("cells"),
    )
