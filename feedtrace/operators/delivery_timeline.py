"""Track file count changes and missed deadlines for each feed's deliveries over time.

A ``moment`` is a timestamp in epoch microseconds. A delivery is keyed by ``feed_id`` and ``file_date``.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    col,
    explode,
    expr,
    greatest,
    lit,
    posexplode,
    sequence,
    transform,
    unix_date,
    when,
    zeroifnull,
)

from feedtrace.functions.times import (
    first_date_on_or_after,
    from_epoch_micros,
    timedelta_to_micros,
)
from feedtrace.operators.arrivals import delivery_status
from feedtrace.operators.skew import lookup_join, with_running_totals

DELIVERY_KEY = ["feed_id", "file_date"]

_MICROS_PER_DAY = timedelta_to_micros(timedelta(days=1))


@dataclass(frozen=True)
class Schedule:
    """A daily schedule for all feeds from ``first_due``. Deliveries are due within ``allowed`` of each date's start."""

    first_due: date
    allowed: timedelta = timedelta(hours=48)

    def deadlines(self, configs: DataFrame, time_range: range) -> DataFrame:
        """Return the deliveries whose deadline falls within ``time_range``, with the deadline as ``moment``."""
        sla_micros = timedelta_to_micros(self.allowed)
        first_day, last_day = (
            (ts - 1 - sla_micros) // _MICROS_PER_DAY
            for ts in (time_range.start, time_range.stop)
        )
        first_day = max(first_day + 1, (self.first_due - date(1970, 1, 1)).days)
        days = (
            sequence(lit(first_day), lit(last_day))
            if first_day <= last_day
            else array().cast("array<int>")
        )
        return configs.select("feed_id", explode(days).alias("day")).selectExpr(
            "feed_id",
            "replace(string(date_from_unix_date(day)), '-') AS file_date",
            f"day * {_MICROS_PER_DAY} + {sla_micros} AS moment",
        )


def compute_file_count_deltas(files: DataFrame, landed_micros: Column) -> DataFrame:
    """Compute the net file count ``change`` per delivery and timestamp from each file's ``dates`` and landing time.

    A file counts toward the first of its dates that isn't in the future. Its validity interval for a date therefore
    runs from the later of its landing time and that date's start until an earlier convention's date starts.
    """
    day_starts = transform(
        "dates",
        lambda date_str: unix_date(first_date_on_or_after(date_str)).cast("long")
        * _MICROS_PER_DAY,
    )
    candidates = files.withColumn("begins", day_starts).select(
        "*", posexplode("dates").alias("index", "file_date")
    )
    intervals = candidates.select(
        *DELIVERY_KEY,
        greatest(landed_micros, expr("begins[index]")).alias("since"),
        array_min(F.slice("begins", 1, "index")).alias("until"),
    )
    deltas = intervals.filter("until IS NULL OR since < until").selectExpr(
        *DELIVERY_KEY, "stack(2, since, 1, until, -1) AS (moment, change)"
    )
    return (
        deltas.dropna()
        .groupBy(*DELIVERY_KEY, "moment")
        .agg(F.sum("change").alias("change"))
    )


def build_delivery_reports(
    configs: DataFrame, deltas: DataFrame, deadlines: DataFrame, prior_counts: DataFrame
) -> DataFrame:
    """Build status reports for file count ``deltas`` and missed ``deadlines``, starting from ``prior_counts``.

    Deltas at the same timestamp are summed and applied before any deadline at that timestamp. A net change of zero
    is not reported.
    """
    events = deltas.unionByName(
        deadlines.withColumn("is_deadline", lit(True)), allowMissingColumns=True
    )
    timeline = events.groupBy(*DELIVERY_KEY, "moment").agg(
        zeroifnull(F.sum("change")).alias("change"),
        F.max("is_deadline").alias("is_deadline"),
    )
    running_totals = with_running_totals(
        timeline, DELIVERY_KEY, ["moment"], added=col("change")
    )
    with_counts = lookup_join(
        running_totals,
        prior_counts.select(*DELIVERY_KEY, "found"),
        DELIVERY_KEY,
        "left",
    )
    actual = zeroifnull("found") + col("added")
    expected = col("file_count")
    statuses = array(
        when(col("change") != 0, delivery_status(actual, expected)),
        when(col("is_deadline") & (actual < expected), "overdue"),
    )
    return lookup_join(
        with_counts, configs.select("feed_id", "file_count"), ["feed_id"]
    ).select(
        *DELIVERY_KEY,
        from_epoch_micros(col("moment")).alias("reported_at"),
        explode(array_compact(statuses)).alias("status"),
        actual.alias("found"),
    )
