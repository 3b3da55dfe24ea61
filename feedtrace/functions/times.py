"""Arithmetic on UTC timestamps stored as ``timestamp_ntz``.

Most of Spark's date functions convert through the session time zone and shift timestamps that fall in a daylight
saving gap. These helpers are independent of the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    concat,
    concat_ws,
    date_add,
    expr,
    greatest,
    least,
    lit,
    make_date,
    pmod,
    regexp_extract,
    substr,
    timestamp_micros,
    translate,
    unix_micros,
    when,
)

from feedtrace.functions.text import anchor_pattern

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"
_MICROSECOND = "interval '0.000001' second"
_ISO_INSTANT = r"((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?)Z"


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def timedelta_to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def datetime_to_epoch_micros(dt: datetime) -> int:
    """Return microseconds since the Unix epoch. A naive ``dt`` is treated as UTC."""
    return timedelta_to_micros(
        dt.replace(tzinfo=dt.tzinfo or timezone.utc)
        - datetime.fromtimestamp(0, timezone.utc)
    )


def utc_literal(dt: datetime) -> Column:
    """Return a UTC ``timestamp_ntz`` literal. A naive ``dt`` is treated as UTC."""
    if dt.tzinfo:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(dt.isoformat()).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    return call_function("div", end - start, expr(_MICROSECOND))


def epoch_micros(timestamp: Column) -> Column:
    return micros_between(expr(_EPOCH), timestamp)


def from_epoch_micros(count: Column) -> Column:
    return expr(_EPOCH) + expr(_MICROSECOND) * count


def to_utc_ntz(instant: Column) -> Column:
    """Convert a timezone-aware timestamp to a UTC ``timestamp_ntz``."""
    return from_epoch_micros(unix_micros(instant))


def from_utc_ntz(timestamp: Column) -> Column:
    return timestamp_micros(epoch_micros(timestamp))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    return floor_div(dividend + (divisor - 1), divisor)


def period_number(timestamp: Column, period: timedelta) -> Column:
    """Return the index of the epoch-aligned period that contains the timestamp."""
    return floor_div(epoch_micros(timestamp), timedelta_to_micros(period))


def iso_instant(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss.SSSSSSZ``."""
    text = translate(timestamp.cast("string"), " ", "T")
    fraction_length = F.length(text) - len("yyyy-MM-ddTHH:mm:ss")
    return concat(text, substr(lit(".000000Z"), fraction_length + 1))


def parse_iso_instant(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.SSSSSS]Z``; null for other formats and invalid timestamps."""
    return regexp_extract(text, anchor_pattern(_ISO_INSTANT), 1).try_cast(
        "timestamp_ntz"
    )


def format_compact_date(day: date) -> str:
    """Format a date as ``yyyyMMdd``, as used in file names."""
    return day.isoformat().replace("-", "")


def parse_compact_date(text: Column) -> Column:
    """Parse eight digits as ``yyyyMMdd``; null unless they form a valid date in year 1 or later."""
    year = text.substr(1, 4)
    return when(
        year != "0000",
        concat_ws("-", year, text.substr(5, 2), text.substr(7, 2)).try_cast("date"),
    )


def first_date_on_or_after(text: Column) -> Column:
    """Return the earliest date whose ``yyyyMMdd`` is >= the eight-digit input, e.g. 2025-04-01 for 20250399."""
    year, month, day = (
        text.substr(start, length).cast("int")
        for start, length in ((1, 4), (5, 2), (7, 2))
    )
    month_start = make_date(year, month, lit(1))
    return (
        when(month == 0, make_date(year, lit(1), lit(1)))
        .when(month > 12, make_date(year + 1, lit(1), lit(1)))
        .otherwise(
            least(
                date_add(month_start, greatest(day - 1, lit(0))),
                add_months(month_start, 1),
            )
        )
    )
