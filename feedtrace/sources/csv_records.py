"""Parallel record reader for CSV files of any size, including files with multiline cells.

Whether a line break ends a record depends on every quote before it, which is why Spark reads such a file in one task.
Here each task reads the lines of a byte range and counts those with an odd number of quotes. A prefix sum over the
ranges then determines whether each line starts inside a quoted cell. Only the lines of multiline records are shuffled
for reassembly.

A single unpaired quote would flip the count's parity for the rest of the file. A second prefix scan, over only the
counted lines, finds these lines and excludes them from the count, so malformed files are also read in parallel.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    inline,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    when,
)

from feedtrace.functions.csv_text import closes_quote, opens_quote, split_cells
from feedtrace.operators.skew import lookup_join, with_running_totals
from feedtrace.workspace import Snapshot, materialize

log = logging.getLogger(__name__)

MAX_RECORD_BYTES = 2**28

_RANGE_KEY = ["file", "range_start"]
# Whether a line is part of a multiline record, and that record's index among the file's multiline records.
_IS_PART = "opens OR closes OR turns % 2 = 1"
_SPAN = "turns DIV 2"


class QuotingError(ValueError):
    """Raised when an unpaired quote makes a file's record boundaries ambiguous."""


@dataclass(frozen=True)
class CsvRecords:
    """CSV ``header`` cells and data ``records``, with columns ``file``, ``line`` (1-based start) and ``record``."""

    header: list[str]
    records: DataFrame


def _count_preceding_rows(condition: Column) -> Column:
    """Count the partition's preceding rows that match ``condition``. A window would shuffle already ordered text."""

    def running_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        total = 0
        for flags in batches:
            yield pc.subtract(pc.cumulative_sum(flags, start=total), flags)
            total += pc.sum(flags, min_count=0).as_py()

    return arrow_udf(running_count, "long").asNondeterministic()(condition.cast("long"))


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines with ``opens`` and ``closes`` quote flags. ``turns`` counts the preceding flagged lines."""
    scanned_df = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("range_start"),
        monotonically_increasing_id().alias("line"),
        col("value").alias("text"),
        octet_length("value").alias("n_bytes"),
        opens_quote(col("value")).alias("opens"),
        closes_quote(col("value")).alias("closes"),
    )
    # Materialize the scan, because rescanning could split the files at different offsets.
    lines = materialize(
        scanned_df.withColumn("turns", _count_preceding_rows(expr("opens OR closes")))
    )
    aggs = [
        "count(*) AS lines",
        "count_if(opens OR closes) AS turns",
        "min(line) AS line_0",
        "min(turns) AS turn_0",
    ]
    ranges = lines.groupBy(*_RANGE_KEY).agg(*map(expr, aggs))
    totals = with_running_totals(
        ranges,
        ["file"],
        ["range_start"],
        all_lines=col("lines"),
        all_turns=col("turns"),
    )
    offsets = [
        "all_lines - lines - line_0 AS lines_off",
        "all_turns - turns - turn_0 AS turns_off",
    ]
    return lookup_join(
        lines, materialize(totals.selectExpr(*_RANGE_KEY, *offsets)), _RANGE_KEY
    ).selectExpr(
        *_RANGE_KEY,
        "line + lines_off + 1 AS line",
        "text",
        "n_bytes",
        "opens",
        "closes",
        "turns + turns_off AS turns",
    )


def _find_suspect_spans(lines: DataFrame, max_bytes: int) -> DataFrame:
    """Find multiline records that are oversized or have mismatched quotes. ``ends`` holds the first and last line."""
    spans = lines.filter(_IS_PART).groupBy("file", expr(_SPAN))
    position = struct("line", "range_start")
    return spans.agg(
        array(F.min(position), F.max(position)).alias("ends"),
        expr("count_if(IF(turns % 2 = 0, opens, closes)) AS fitting"),
        expr("sum(n_bytes + 1) - 1 AS n_bytes"),
    ).filter((col("fitting") < 2) | (col("n_bytes") > max_bytes))


def _find_unpaired_quotes(lines: DataFrame) -> DataFrame:
    """Return the byte range and ``line`` number of each line with an unpaired opening or closing quote.

    A line that can only open or only close a cell determines the quote state after it, regardless of earlier lines.
    Each such line starts a segment (``stretch``), whose remaining lines can do either and so pair with each other. Any
    cell left open at the end of a segment is then matched against the first line of the next segment.
    """
    quote_lines = lines.filter("opens OR closes").select(
        *_RANGE_KEY, "line", "opens", "closes"
    )
    segmented_df = with_running_totals(
        quote_lines, ["file"], ["line"], stretch=expr("int(opens <> closes)")
    )
    position = struct("line", "range_start")
    segments = segmented_df.groupBy("file", "stretch").agg(
        F.min(when(~col("opens"), position)).alias("closing"),
        when(count_if("opens") % 2 == 1, F.max(position)).alias("opening"),
    )
    endpoints = segments.selectExpr(
        "file", "stack(2, stretch, closing, stretch + 1, opening) AS (border, place)"
    )
    boundaries = endpoints.groupBy("file", "border").agg(
        F.min("place").alias("place"), count("place").alias("ends")
    )
    return boundaries.filter("ends = 1").select("file", "place.*")


def _ignore_unpaired_quotes(lines: DataFrame, unpaired: DataFrame) -> DataFrame:
    """Clear the quote flags of ``unpaired`` lines and adjust ``turns``. Only the affected byte ranges are shuffled."""
    counts = unpaired.groupBy(*_RANGE_KEY).agg(count("*").alias("strays"))
    ranges = (
        lines.select(*_RANGE_KEY)
        .distinct()
        .join(counts, _RANGE_KEY, "left")
        .fillna({"strays": 0})
    )
    ranges = materialize(
        with_running_totals(ranges, ["file"], ["range_start"], all_strays=col("strays"))
    )
    adjusted = lookup_join(lines, ranges, _RANGE_KEY).withColumn(
        "turns", expr("turns - all_strays")
    )
    marked = adjusted.filter("strays > 0").join(
        unpaired.withColumn("mark", lit(True)), [*_RANGE_KEY, "line"], "left"
    )
    window = (
        Window.partitionBy(*_RANGE_KEY)
        .orderBy(desc("line"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    flags = {name: col(name) & col("mark").isNull() for name in ("opens", "closes")}
    recounted = marked.withColumns(
        {"turns": col("turns") + count("mark").over(window), **flags}
    )
    return (
        adjusted.filter("strays = 0")
        .select(lines.columns)
        .union(materialize(recounted.select(lines.columns)))
    )


def _with_paired_quotes(lines: DataFrame, strict: bool, max_bytes: int) -> DataFrame:
    """Ensure opening and closing quotes alternate. An unpaired quote would corrupt all later record boundaries."""

    def handle_unpaired(lines: DataFrame, unpaired: Snapshot, reason: str) -> DataFrame:
        if not unpaired.count:
            return lines
        first = unpaired.rows.orderBy("file", "line").first()
        message = f"A quote in line {first.line} of {first.file} {reason}."
        if strict:
            raise QuotingError(message)
        log.warning(
            "%s Lines like it, %d in all, are read as records of their own.",
            message,
            unpaired.count,
        )
        return _ignore_unpaired_quotes(lines, unpaired.rows)

    if _find_suspect_spans(lines, max_bytes).isEmpty():
        return lines
    lines = handle_unpaired(
        lines, Snapshot(_find_unpaired_quotes(lines)), "has no partner"
    )
    oversized_span_ends = _find_suspect_spans(lines, max_bytes).select(
        "file", inline("ends")
    )
    return handle_unpaired(
        lines, Snapshot(oversized_span_ends), f"has no partner within {max_bytes} bytes"
    )


def read_records(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> CsvRecords:
    """Split a UTF-8 file, or a folder of files with the same header, into records.

    Lines end with LF or CRLF, and both are preserved within quotes. A byte-order mark and empty lines between records
    are skipped. A stray quote that can neither open nor close a cell affects only its own line. Any other unpaired
    quote raises :class:`QuotingError` if ``strict``; otherwise its line becomes a separate record. Two stray quotes
    that happen to match are indistinguishable from a quoted cell, so the lines they span form one record. Quotes that
    span more than ``max_record_bytes`` are treated as unpaired, which bounds the data a task collects for one record.
    Malformed lines are never dropped.
    """
    lines = _with_paired_quotes(_read_lines(spark, path), strict, max_record_bytes)
    is_multiline = expr(_IS_PART)
    spans = lines.filter(is_multiline).groupBy("file", expr(_SPAN))
    multiline_df = spans.agg(
        sort_array(collect_list(struct("line", "text"))).alias("parts")
    )
    text_df = lines.filter(~is_multiline).select("file", "line", "text")
    text_df = text_df.union(
        multiline_df.select(
            "file", col("parts.line")[0], array_join("parts.text", "\n")
        )
    )
    text = col("text")
    record = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    records = text_df.select("file", "line", record.alias("record")).filter(
        "record <> ''"
    )

    header_lines = materialize(
        lines.filter(~text.isin("", "\r"))
        .groupBy("file")
        .agg(F.min("line").alias("line"))
    )
    headers = (
        records.join(header_lines, header_lines.columns)
        .select(split_cells(col("record")))
        .distinct()
        .take(2)
    )
    if len(headers) > 1:
        raise ValueError(f"The files in {path} have different headers.")
    return CsvRecords(
        headers[0][0] if headers else [],
        records.join(header_lines, header_lines.columns, "anti"),
    )
