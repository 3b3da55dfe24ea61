"""Metric time series: selection by label and point-in-time evaluation.

A series is identified by its metric and labels. Samples may be redelivered; duplicates for the same series and
timestamp are resolved by keeping the highest ``sample_id``. Samples are first reduced with a partial (map-side)
aggregation and sorted only within time slices, so no task has to hold the full history of a high-volume series.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    posexplode,
    sequence,
    struct,
    when,
    window,
    xxhash64,
)

from feedtrace.functions.text import is_full_match
from feedtrace.functions.times import (
    ceil_div,
    epoch_micros,
    floor_div,
    from_epoch_micros,
    timedelta_to_micros,
    period_number,
    utc_literal,
)

LABELS = ("cluster", "instance", "job", "name", "topic")
SERIES_KEY = ("metric", *LABELS)

SCRAPE_INTERVAL = timedelta(seconds=60)
# How long the latest sample of a series remains valid before it is considered stale.
LOOK_BACK = timedelta(minutes=5)

_TIME_SLICE_DURATION = timedelta(hours=1)


def scrape_window(timestamp: Column | str) -> Column:
    """Return the ``start`` and ``end`` of the scrape interval that contains a timestamp."""
    return window(timestamp, f"{SCRAPE_INTERVAL.seconds} seconds")


def select_series(
    samples: DataFrame,
    equal: Mapping[str, str | Sequence[str]] | None = None,
    matching: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the finite samples of the series that satisfy all matchers, filling null labels with ``''``.

    Matcher keys are ``metric`` or a label name. ``equal`` specifies one or more accepted values; ``matching``
    specifies a regex that must match the entire value. Equality filters are pushed down to the Parquet scan.
    """
    filtered_df = samples.filter(F.abs("value") < float("inf"))
    for label, accepted in (equal or {}).items():
        values = [accepted] if isinstance(accepted, str) else list(accepted)
        is_match = col(label).isin(values)
        filtered_df = filtered_df.filter(
            is_match | col(label).isNull() if "" in values else is_match
        )
    filtered_df = filtered_df.fillna("", LABELS)
    for label, pattern in (matching or {}).items():
        filtered_df = filtered_df.filter(is_full_match(col(label), pattern))
    return filtered_df


def latest_samples(
    samples: DataFrame, keys: Sequence[Column | str] = SERIES_KEY
) -> DataFrame:
    """Return the ``ts``, ``sample_id`` and ``value`` of the latest sample per key (per series by default).

    Also supports streaming DataFrames, and partial results can be re-aggregated.
    """
    # Encode timestamp and ID as one exact decimal. Comparing a struct would force Spark to sort every sample.
    recency = epoch_micros(col("ts")) * lit(Decimal(2**64)) + col("sample_id")
    latest_aggs = [
        max_by(name, "recency").alias(name) for name in ["sample_id", "value"]
    ]
    return (
        samples.withColumn("recency", recency)
        .groupBy(*keys)
        .agg(F.max("ts").alias("ts"), *latest_aggs)
    )


def deduplicate_samples(
    samples: DataFrame, series: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Deduplicate by series and ``ts``, keeping the ``value`` with the highest ``sample_id``."""
    return samples.groupBy(*series, "ts").agg(
        max_by("value", "sample_id").alias("value")
    )


def get_instant_vector(
    samples: DataFrame,
    eval_time: datetime | None = None,
    look_back: timedelta = LOOK_BACK,
) -> DataFrame:
    """Return each series' latest finite sample in the look-back window up to ``eval_time`` (default: last scrape)."""
    ts = col("ts")
    if eval_time:
        is_recent = (ts > utc_literal(eval_time - look_back)) & (
            ts <= utc_literal(eval_time)
        )
    else:
        is_recent = ts > samples.agg(F.max(ts) - lit(look_back)).scalar()
    return latest_samples(select_series(samples.filter(is_recent))).drop("sample_id")


def compute_series_spans(samples: DataFrame) -> DataFrame:
    """Compute the sample count, first and last timestamps, and last value of each selected series."""
    return (
        deduplicate_samples(samples)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("sample_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            max_by("value", "ts").alias("last_value"),
        )
    )


def fingerprint_series(
    samples: DataFrame, keep: Sequence[str], series: Sequence[str] = SERIES_KEY
) -> tuple[DataFrame, list[str]]:
    """Prune the labels to those in ``keep`` and return the samples along with their new series key columns.

    The other labels account for most of the row size and only distinguish series, so a 128-bit hash replaces them.
    Even with 10^12 series, the probability of any collision is about 10^-15.
    """
    dropped_labels = [label for label in series if label not in keep]
    hash_cols = (
        {
            f"fingerprint_{seed}": xxhash64(lit(seed), *dropped_labels, *keep)
            for seed in (1, 2)
        }
        if dropped_labels
        else {}
    )
    key_cols = [*hash_cols, *keep]
    return (
        samples.withColumns(hash_cols).select(*key_cols, "ts", "sample_id", "value"),
        key_cols,
    )


def _slice_window(key_cols: Sequence[str], order_col: str) -> WindowSpec:
    return Window.partitionBy(*key_cols, "slice").orderBy(order_col)


def evaluate_instant_vectors(
    samples: DataFrame,
    keep: Sequence[str] = SERIES_KEY,
    series: Sequence[str] = SERIES_KEY,
    step: timedelta = SCRAPE_INTERVAL,
    look_back: timedelta = LOOK_BACK,
) -> DataFrame:
    """Evaluate the instant vector of the selected series at every multiple of ``step``.

    Returns one row per ``eval_time`` and active series, with the ``keep`` labels and the ``value``. To check only
    whether any series in a group is active, pass the group's labels as ``series`` to treat it as a single series.

    Each sample is emitted only for the steps before it is superseded or expires (typically one step), rather than
    being compared in every look-back window that contains it.
    """
    step_micros = timedelta_to_micros(step)
    steps_per_slice = max(_TIME_SLICE_DURATION, look_back * 8, step) // step
    fingerprinted_df, key_cols = fingerprint_series(samples, keep, series)
    ts_micros = epoch_micros(col("ts"))
    first_step = col("first_step")
    expiry = col("expiry")
    slices = sequence(
        floor_div(first_step, steps_per_slice), floor_div(expiry - 1, steps_per_slice)
    )
    slice_start = col("slice") * steps_per_slice
    next_sample_step = lead(first_step).over(_slice_window(key_cols, "first_step"))
    return (
        latest_samples(
            fingerprinted_df.withColumn("first_step", ceil_div(ts_micros, step_micros)),
            [*key_cols, "first_step"],
        )
        .withColumn(
            "expiry", ceil_div(ts_micros + timedelta_to_micros(look_back), step_micros)
        )
        .select(*key_cols, first_step, expiry, "value", explode(slices).alias("slice"))
        .withColumn("start", greatest(first_step, slice_start))
        .withColumn(
            "end", least(next_sample_step, expiry, slice_start + steps_per_slice)
        )
        .filter(col("start") < col("end"))
        .withColumn("step", explode(sequence("start", col("end") - 1)))
        .select(
            from_epoch_micros(col("step") * step_micros).alias("eval_time"),
            *keep,
            "value",
        )
    )


def compute_counter_increases(
    samples: DataFrame, keep: Sequence[str], max_gap: timedelta = LOOK_BACK
) -> DataFrame:
    """Compute each selected counter's ``increase`` between consecutive samples less than ``max_gap`` apart.

    A decrease indicates a counter reset, so the full value counts as the increase. The result also includes the
    ``keep`` labels and ``ts``.
    """
    fingerprinted_df, key_cols = fingerprint_series(samples, keep)
    ts = col("ts")
    value = col("value")
    previous = col("before")
    slice_length = max(_TIME_SLICE_DURATION, max_gap * 8)
    # Samples near the end of a slice are replicated into the next one, where they are only used as lag values.
    slices = sequence(
        period_number(ts, slice_length), period_number(ts + lit(max_gap), slice_length)
    )
    increase = when(value < previous["value"], value).otherwise(
        value - previous["value"]
    )
    return (
        deduplicate_samples(fingerprinted_df, key_cols)
        .select("*", posexplode(slices).alias("slices_ahead", "slice"))
        .withColumn(
            "before", lag(struct(ts, value)).over(_slice_window(key_cols, "ts"))
        )
        .filter((col("slices_ahead") == 0) & (ts - previous["ts"] < lit(max_gap)))
        .select(*keep, ts, increase.alias("increase"))
    )


def _merge_partial_runs(partial_runs: DataFrame) -> DataFrame:
    """Within each slice, merge consecutive partial runs up to and including the next one that ends in a recovery."""
    preceding_window = _slice_window(SERIES_KEY, "started_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        partial_runs.withColumn(
            "recoveries_before", count("recovered_at").over(preceding_window)
        )
        .groupBy(*SERIES_KEY, "slice", "recoveries_before")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last_down_at").alias("last_down_at"),
            F.max("recovered_at").alias("recovered_at"),
            F.sum("down_samples").alias("down_samples"),
        )
    )


def find_zero_runs(samples: DataFrame) -> DataFrame:
    """Find the maximal runs of zeros in each selected series; ``recovered_at`` is the timestamp of the next sample.

    Runs are first detected within each time slice. Only the first and the open-ended partial run of each slice are
    then sorted across the whole series, to merge runs that cross a slice boundary.
    """
    ts, is_down = col("ts"), col("value") == 0
    slice_runs = _merge_partial_runs(
        deduplicate_samples(samples).select(
            *SERIES_KEY,
            period_number(ts, _TIME_SLICE_DURATION).alias("slice"),
            ts.alias("started_at"),
            when(is_down, ts).alias("last_down_at"),
            when(~is_down, ts).alias("recovered_at"),
            is_down.cast("bigint").alias("down_samples"),
        )
    )
    is_interior = (col("recoveries_before") > 0) & col("recovered_at").isNotNull()
    is_zero_run = col("down_samples") > 0
    runs_to_merge = slice_runs.filter(is_zero_run | ~is_interior).withColumn(
        "slice", when(is_interior, col("slice"))
    )
    return (
        _merge_partial_runs(runs_to_merge)
        .filter(is_zero_run)
        .drop("slice", "recoveries_before")
    )
