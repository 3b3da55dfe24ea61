r"""Parse the Prometheus text exposition format into samples. Supports batch and streaming DataFrames.

A sample line is ``metric{label="text",...} value [epoch milliseconds]``. The braces are optional, and label values
escape backslash, double quote and line feed as ``\\``, ``\"`` and ``\n``. Blank lines and lines starting with ``#``
are ignored. The patterns use possessive quantifiers, so a line of any length takes linear time and constant stack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    btrim,
    col,
    inline,
    instr,
    length,
    lit,
    map_from_entries,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    substr,
    substring_index,
    transform,
    when,
)

from feedtrace.functions.arrays import with_pushdown_barrier, make_struct
from feedtrace.functions.text import anchor_pattern, empty_to_null
from feedtrace.functions.times import from_epoch_micros
from feedtrace.operators.messages import MAX_SAMPLE_EPOCH_MILLIS

SCRAPE_KEY = ["instance", "job", "ts"]

_BLANKS_PATTERN = r"[ \t]*+"
_METRIC_PATTERN = rf"\A{_BLANKS_PATTERN}([A-Za-z_:][A-Za-z0-9_:]*+)(?![^ \t\r{{])"
_LABEL = rf'[A-Za-z_][A-Za-z0-9_]*+{_BLANKS_PATTERN}={_BLANKS_PATTERN}"(?:[^"\\]++|\\[\\"n])*+"'
_LABEL_SET_PATTERN = rf"\{{{_BLANKS_PATTERN}(?:{_LABEL}{_BLANKS_PATTERN}(?:,{_BLANKS_PATTERN}|(?=\}})))*+\}}"
_SERIES_PATTERN = rf"{_METRIC_PATTERN}{_BLANKS_PATTERN}(?:{_LABEL_SET_PATTERN}|(?!\{{))"
_NUMBER_PATTERN = (
    r"(?i:nan|[+-]?(?:inf(?:inity)?|(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?))"
)
_SAMPLE_VALUE_PATTERN = anchor_pattern(
    rf"{_BLANKS_PATTERN}({_NUMBER_PATTERN})(?:[ \t]++([^\r]*+))?\r?"
)


def _unescape(text: Column) -> Column:
    """Unescape a label value, splitting on escaped backslashes first so the next character isn't read as an escape."""

    def unescape_part(part: Column) -> Column:
        return replace(replace(part, lit(r"\n"), lit("\n")), lit(r"\""), lit('"'))

    return when(
        text.contains("\\"),
        array_join(transform(split(text, r"\\\\"), unescape_part), "\\"),
    ).otherwise(text)


def _parse_label(written: Column) -> Column:
    quote_pos = instr(written, '"')
    name = btrim(substring_index(written, "=", 1), lit(" \t"))
    return make_struct(
        label=name,
        text=_unescape(written.substr(quote_pos + 1, length(written) - quote_pos - 1)),
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each ``page`` into one row per sample line, keeping its ``instance``, ``job`` and scrape time ``ts``.

    ``position`` is the 1-based index among the page's sample lines. A valid line yields its ``metric``, ``labels``
    sorted by name, ``value`` and optional timestamp as ``sampled_at``. A malformed line instead yields an error code
    in ``problem`` and the raw ``line``. A null page yields no rows.
    """
    line = col("line")
    series = col("series")
    millis = col("millis")
    lines = F.filter(
        split("page", "\n"), lambda text: ~text.rlike(r"\A[ \t\r]*+(?:#|\z)")
    )
    value_and_ts = substr(line, length(series) + 1)
    raw_labels = regexp_extract_all(
        series, lit(rf"[{{,]{_BLANKS_PATTERN}({_LABEL})"), 1
    )
    parsed_fields = make_struct(
        metric=empty_to_null(regexp_extract(line, _METRIC_PATTERN, 1)),
        labels=sort_array(transform(raw_labels, _parse_label)),
        value=regexp_extract(value_and_ts, _SAMPLE_VALUE_PATTERN, 1).try_cast("double"),
        millis=empty_to_null(
            btrim(regexp_extract(value_and_ts, _SAMPLE_VALUE_PATTERN, 2), lit(" \t"))
        ),
    )
    has_invalid_ts = millis.isNotNull() & ~millis.try_cast("long").between(
        0, MAX_SAMPLE_EPOCH_MILLIS
    ).eqNullSafe(True)
    error_code = (
        when(col("metric").isNull(), "bad_metric")
        .when(series == "", "bad_labels")
        .when(size(array_distinct("labels.label")) < size("labels"), "repeated_label")
        .when(col("value").isNull(), "bad_value")
        .when(has_invalid_ts, "bad_ts")
    )
    sample_cols = {name: col(name) for name in ("metric", "labels", "value")}
    sample_cols["sampled_at"] = from_epoch_micros(millis.try_cast("long") * 1000)
    is_valid = col("problem").isNull()
    return (
        pages.select(*SCRAPE_KEY, posexplode(lines).alias("index", "line"))
        .withColumn(
            "series", with_pushdown_barrier(regexp_extract(line, _SERIES_PATTERN, 0))
        )
        .select("*", inline(array(parsed_fields)))
        .withColumn("problem", error_code)
        .select(
            *SCRAPE_KEY,
            (col("index") + 1).alias("position"),
            *(when(is_valid, value).alias(name) for name, value in sample_cols.items()),
            "problem",
            when(~is_valid, line).alias("line"),
        )
    )


def to_metric_samples(parsed: DataFrame) -> DataFrame:
    """Convert valid lines to the ``metric_samples`` schema, followed by all their ``labels`` as a map.

    The target's ``instance`` and ``job`` override labels with those names. IDs depend only on the scrape key and
    increase with position, so reprocessing a page yields exact duplicates, and if a series appears twice on a page,
    the later value takes precedence.
    """
    valid_samples = parsed.filter("problem IS NULL").withColumn(
        "labels", map_from_entries("labels")
    )
    return valid_samples.selectExpr(
        f"(xxhash64({', '.join(SCRAPE_KEY)}) >> 1) + position AS sample_id",
        "coalesce(sampled_at, ts) AS ts",
        "ts AS received_at",
        "metric",
        "labels.cluster",
        "instance",
        "job",
        "labels.name",
        "labels.topic",
        "value",
        "labels",
    )
