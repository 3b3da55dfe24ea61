"""Validate the names, dates and counts of the files that have landed for each feed.

``configs`` and ``notifications`` use the schemas of the ``landing_configs`` and ``landed_files`` tables. Dates in file
names are eight digits and are compared as strings, so they need not be valid calendar dates.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    format_string,
    get,
    inline_outer,
    lit,
    map_from_entries,
    max_by,
    min_by,
    percentile_approx,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from feedtrace.functions.arrays import with_pushdown_barrier, make_struct
from feedtrace.functions.text import full_match_group
from feedtrace.functions.times import (
    format_compact_date,
    floor_div,
    micros_between,
    parse_compact_date,
)
from feedtrace.operators.skew import lookup_join

# Validation messages.
BAD_NAME_MESSAGE = "File '%s' does not match any naming convention."
COUNT_MISMATCH_MESSAGE = "File count mismatch: Expected %s, Found %s"
SUCCESS_MESSAGE = "Success: File count and naming conventions match!"

# Status codes returned by the dated check.
SUCCESS_CODE = 200
PARTIAL_SUCCESS_CODE = 206

_RECORD_TYPE_GROUP, _DATE_GROUP = 1, 2
_USUAL_CONVENTIONS = 6
_DELAY_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def assign_to_feeds(configs: DataFrame, files: DataFrame) -> DataFrame:
    """Join each file to every feed with a matching bucket and prefix, and add its ``file_name``.

    Joining on the bucket alone would compare all files in a hot bucket with all of its feeds. Instead, each key is
    truncated to every configured prefix length at which it also matches such a prefix's last byte, and these few
    candidates are equi-joined. The number of lengths is bounded by the longest prefix, regardless of the feed count.
    """
    key = col("file_key")
    prefix = col("prefix")
    length = col("length")
    # Binary values support direct indexing, whereas strings must be scanned from the start.
    prefix_bytes = prefix.cast("binary")
    last_bytes_by_length = configs.groupBy(F.length(prefix_bytes).alias("length")).agg(
        collect_set(substring(prefix_bytes, -1, 1)).alias("endings")
    )
    candidates = (
        files.filter(~key.endswith("/"))
        .withColumn("key_bytes", key.cast("binary"))
        .withColumn(
            "shapes",
            last_bytes_by_length.agg(
                collect_list(struct("length", "endings"))
            ).scalar(),
        )
        .select(*files.columns, "key_bytes", inline_outer("shapes"))
        .filter(
            array_contains("endings", substring("key_bytes", length, 1)) | (length == 0)
        )
        .select(
            *files.columns,
            substring("key_bytes", 1, length).cast("string").alias("prefix"),
        )
    )
    return lookup_join(candidates, configs, ["bucket", "prefix"]).withColumn(
        "file_name", replace(key, prefix)
    )


def feed_files(configs: DataFrame, notifications: DataFrame) -> DataFrame:
    """Deduplicate notifications to one row per feed and file, with its first and last landing time."""
    files = notifications.groupBy("bucket", "file_key").agg(
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return assign_to_feeds(configs, files)


def feed_listing(configs: DataFrame, notifications: DataFrame) -> DataFrame:
    """List each feed's files with their latest size and upload count."""
    uploads = notifications.distinct().groupBy("bucket", "file_key")
    files = uploads.agg(
        max_by("size_bytes", struct("landed_at", "notice_id")).alias("size_bytes"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        count("*").alias("upload_count"),
    )
    return assign_to_feeds(configs, files).select(
        "feed_id",
        "file_key",
        "file_name",
        "size_bytes",
        "first_landed_at",
        "last_landed_at",
        "upload_count",
    )


def _dates_by_convention(file_name: Column) -> Column:
    """Extract one date per naming convention from a file name; empty or null where the convention doesn't match.

    A regex expression caches only its most recently compiled pattern. The leading conventions each get their own
    expression, so they compile once for consecutive files of the same feed. Any remaining conventions share one.
    """

    def extract_date(pattern: Column) -> Column:
        return full_match_group(file_name, pattern, _DATE_GROUP)

    patterns = col("naming_conventions.pattern")
    leading = array(
        *(extract_date(get(patterns, index)) for index in range(_USUAL_CONVENTIONS))
    )
    return concat(
        leading,
        transform(
            F.slice(patterns, _USUAL_CONVENTIONS + 1, size(patterns)), extract_date
        ),
    )


def with_file_name_dates(files: DataFrame) -> DataFrame:
    """Add the ``dates`` extracted from each feed file's name by the matching conventions, in convention order."""
    with_dates = files.sortWithinPartitions("feed_id").withColumn(
        "dates", _dates_by_convention(col("file_name"))
    )
    return with_dates.withColumn(
        "dates",
        with_pushdown_barrier(F.filter("dates", lambda date_str: date_str != "")),
    )


def classify_files(files: DataFrame, today: date | None = None) -> DataFrame:
    """Classify each file by matching its full name against its feed's naming conventions, in order.

    ``status`` is ``dated`` for the first match whose date isn't after ``today``, else ``future`` for the first
    match, else ``bad_name``. The match determines ``convention``, its index ``convention_no``, ``rec_type`` and
    ``file_date``. If ``today`` is omitted, no date is treated as future and the first match is used.
    """
    file_name = col("file_name")
    match = col("match")

    def build_sort_key(file_date: Column, index: Column) -> Column:
        is_future = file_date > format_compact_date(today) if today else lit(False)
        return when(
            file_date != "",
            make_struct(is_future=is_future, index=index, date=file_date),
        )

    matched = (
        files.sortWithinPartitions("feed_id")
        .withColumn("dates", _dates_by_convention(file_name))
        .withColumn(
            "match",
            with_pushdown_barrier(array_min(transform("dates", build_sort_key))),
        )
    )
    convention = get("naming_conventions", match["index"])
    return matched.select(
        *files.columns,
        when(match.isNull(), "bad_name")
        .when(match["is_future"], "future")
        .otherwise("dated")
        .alias("status"),
        convention["name"].alias("convention"),
        match["index"].alias("convention_no"),
        full_match_group(file_name, convention["pattern"], _RECORD_TYPE_GROUP).alias(
            "rec_type"
        ),
        match["date"].alias("file_date"),
        when(match.isNotNull(), parse_compact_date(match["date"]).isNotNull()).alias(
            "is_calendar_date"
        ),
    )


def has_status(status: str) -> Column:
    return col("status") == status


def delivery_status(actual: Column, expected: Column) -> Column:
    return (
        when(actual == expected, "complete")
        .when(actual < expected, "too_few")
        .otherwise("too_many")
    )


def naming_errors(classified: DataFrame) -> DataFrame:
    """Return one ``error`` per file that matches no naming convention."""
    error = format_string(BAD_NAME_MESSAGE, "file_name")
    return classified.filter(has_status("bad_name")).select(
        "feed_id", "file_key", error.alias("error")
    )


def group_deliveries(classified: DataFrame) -> DataFrame:
    """Group each feed's dated files by date. Complete dates get a ``process_order``, oldest first."""
    is_complete = has_status("complete")
    # Partition incomplete dates separately to keep them out of the feed's window, however many files they have.
    order_window = Window.partitionBy(
        "feed_id", when(~is_complete, col("file_date"))
    ).orderBy("file_date")
    return (
        classified.filter(has_status("dated"))
        .groupBy("feed_id", "file_date")
        .agg(
            count("*").alias("found"),
            sort_array(collect_list("file_name")).alias("file_names"),
            delivery_status(count("*"), F.max("file_count")).alias("status"),
        )
        .withColumn("process_order", when(is_complete, row_number().over(order_window)))
    )


def _fill_missing_feeds(configs: DataFrame, feed_stats: DataFrame) -> DataFrame:
    """Add rows with zero counts for feeds that have no files."""
    return (
        configs.select("feed_id", "file_count")
        .join(feed_stats, "feed_id", "left")
        .fillna(0)
    )


def dated_check_result(configs: DataFrame, classified: DataFrame) -> DataFrame:
    """Summarize the dated check per feed. Only invalid names cause partial success; other problems are just counted."""
    is_dated = has_status("dated")
    is_complete = col("found") == col("file_count")
    bad_file = when(has_status("bad_name"), struct("file_key", "file_name"))
    feed_stats = (
        classified.groupBy(
            "feed_id", "file_count", "status", "file_date", bad_file.alias("bad_file")
        )
        .agg(count("*").alias("found"))
        .groupBy("feed_id")
        .agg(
            sort_array(collect_list("bad_file"))["file_name"].alias("bad_names"),
            F.sum(when(has_status("future"), col("found"))).alias("future_files"),
            count_if(is_dated & is_complete).alias("complete_dates"),
            count_if(is_dated & ~is_complete).alias("skipped_dates"),
        )
    )
    bad_names = coalesce("bad_names", array())
    return _fill_missing_feeds(configs, feed_stats).select(
        "feed_id",
        when(size(bad_names) > 0, PARTIAL_SUCCESS_CODE)
        .otherwise(SUCCESS_CODE)
        .alias("status_code"),
        transform(bad_names, lambda name: format_string(BAD_NAME_MESSAGE, name)).alias(
            "errors"
        ),
        "future_files",
        "complete_dates",
        "skipped_dates",
    )


def strict_check(configs: DataFrame, notifications: DataFrame) -> DataFrame:
    """Validate each feed's entire folder: first the file count, then the file names. Dates are ignored."""
    feed_stats = (
        classify_files(feed_files(configs, notifications))
        .groupBy("feed_id")
        .agg(
            count("*").alias("found"),
            min_by("file_name", when(has_status("bad_name"), col("file_key"))).alias(
                "bad_name"
            ),
        )
    )
    has_count_mismatch = col("found") != col("file_count")
    has_bad_name = col("bad_name").isNotNull()
    return _fill_missing_feeds(configs, feed_stats).select(
        "feed_id",
        "found",
        when(has_count_mismatch, "count_mismatch")
        .when(has_bad_name, "bad_name")
        .otherwise("ok")
        .alias("status"),
        when(
            has_count_mismatch,
            format_string(COUNT_MISMATCH_MESSAGE, "file_count", "found"),
        )
        .when(has_bad_name, format_string(BAD_NAME_MESSAGE, "bad_name"))
        .otherwise(SUCCESS_MESSAGE)
        .alias("message"),
    )


def yesterday_check(
    configs: DataFrame, notifications: DataFrame, today: date
) -> DataFrame:
    """Check that each feed's folder contains yesterday's complete delivery and no other files."""
    is_yesterday = col("file_date") == format_compact_date(today - timedelta(days=1))
    feed_stats = (
        classify_files(feed_files(configs, notifications))
        .groupBy("feed_id")
        .agg(
            count_if(is_yesterday).alias("yesterday_files"),
            count_if(col("is_calendar_date") & ~is_yesterday).alias("other_dates"),
            count_if(~col("is_calendar_date")).alias("invalid_dates"),
            count_if(has_status("bad_name")).alias("bad_names"),
        )
    )
    unexpected_count = col("other_dates") + col("invalid_dates") + col("bad_names")
    passed = (col("yesterday_files") == col("file_count")) & (unexpected_count == 0)
    return _fill_missing_feeds(configs, feed_stats).select(
        *feed_stats.columns, passed.alias("passed")
    )


def missing_deliveries(
    configs: DataFrame, classified: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Find the dates in a range on which a feed delivered too few files, and list the conventions with no file.

    A feed is due daily from its first file date in the range. If it has none, it is due on every day of the range.
    """
    day = parse_compact_date(col("file_date"))
    deliveries = (
        classified.filter(has_status("dated") & day.between(start_date, end_date))
        .groupBy("feed_id", day.alias("day"))
        .agg(
            make_struct(
                found=count("*"), conventions=collect_set("convention_no")
            ).alias("delivery")
        )
        .groupBy("feed_id")
        .agg(
            F.min("day").alias("start"),
            map_from_entries(collect_list(struct("day", "delivery"))).alias("days"),
        )
    )
    due_dates = explode(sequence(coalesce("start", lit(start_date)), lit(end_date)))
    delivery = try_element_at("days", col("due_date"))
    actual_count = coalesce(delivery["found"], lit(0))
    received = coalesce(delivery["conventions"], array())
    missing = F.filter(
        col("naming_conventions.name"),
        lambda _, index: ~array_contains(received, index),
    )
    return (
        configs.join(deliveries, "feed_id", "left")
        .withColumn("due_date", due_dates)
        .filter(actual_count < col("file_count"))
        .select(
            "feed_id",
            "due_date",
            actual_count.alias("found"),
            missing.alias("absent_conventions"),
        )
    )


def arrival_delays(
    configs: DataFrame,
    notifications: DataFrame,
    today: date,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate per-convention quantiles of the delay from the start of a file's date to its first landing time.

    The quantiles use mergeable sketches, so a convention shared by all feeds costs only one sketch per task.
    """
    midnight = parse_compact_date(col("file_date")).cast("timestamp_ntz")
    delay_seconds = floor_div(
        micros_between(midnight, col("first_landed_at")), 1_000_000
    )
    quantiles = percentile_approx(
        delay_seconds, list(_DELAY_QUANTILES.values()), round(1 / rank_error)
    )
    quantile_columns = [
        quantiles[index].alias(name) for index, name in enumerate(_DELAY_QUANTILES)
    ]
    return (
        classify_files(feed_files(configs, notifications))
        .filter(
            col("is_calendar_date") & (col("file_date") <= format_compact_date(today))
        )
        .groupBy("convention")
        .agg(count("*").alias("files"), *quantile_columns)
    )
