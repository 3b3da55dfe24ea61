"""Streaming jobs over metric samples with the schema of the ``metric_samples`` table."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from feedtrace.functions.times import (
    epoch_micros,
    floor_div,
    timedelta_to_micros,
    micros_between,
    from_utc_ntz,
    to_utc_ntz,
)
from feedtrace.operators.cardinality import estimate_active_counts
from feedtrace.operators.panels import (
    PRODUCE_REQUESTS,
    TOPIC_COUNTERS,
    TRAFFIC_COUNTERS,
)
from feedtrace.operators.series import (
    LOOK_BACK,
    SERIES_KEY,
    fingerprint_series,
    latest_samples,
    scrape_window,
    select_series,
)
from feedtrace.sinks.stored_table import StoredTable, UpsertTable
from feedtrace.streaming.runner import RunningJob, start, start_stateful

# Maximum delay between scrape and arrival for a sample to be included in the panels.
ALLOWED_DELAY = timedelta(minutes=10)

_PANEL_KEY = ["window_start", "name", "group_label"]


def _open_hourly_bucketed_table(
    df: DataFrame,
    folder: str,
    keys: list[str],
    table_cls: type[StoredTable] = UpsertTable,
) -> StoredTable:
    """Open a table of per-minute rows, bucketed by the hour of ``window_start``."""
    window_start = epoch_micros(col("window_start"))
    return table_cls(
        df.sparkSession,
        folder,
        df.schema,
        keys,
        window_start,
        bucket_size=timedelta_to_micros(timedelta(hours=1)),
    )


def _with_window_start(samples: DataFrame) -> DataFrame:
    return samples.withColumn("window_start", scrape_window("ts")["start"])


def _select_panel_samples(
    samples: DataFrame, allowed_delay: timedelta
) -> tuple[DataFrame, list[str]]:
    """Return the on-time samples used by the panels, and their series key columns.

    ``group_label`` is the broker for produce requests and the topic for traffic.
    """
    is_broker_metric = col("name") == PRODUCE_REQUESTS
    counters = (
        select_series(
            samples,
            {
                "metric": TOPIC_COUNTERS,
                "name": [*TRAFFIC_COUNTERS.values(), PRODUCE_REQUESTS],
            },
        )
        .filter(is_broker_metric | (col("topic") != ""))
        .filter(col("received_at") - col("ts") <= lit(allowed_delay))
        .withColumn(
            "group_label",
            when(is_broker_metric, col("instance")).otherwise(col("topic")),
        )
    )
    return fingerprint_series(counters, keep=["name", "group_label"])


def _aggregate_panel_totals(latest_df: DataFrame, window_col: str) -> DataFrame:
    grouped = latest_df.groupBy(window_col, "name", "group_label")
    return grouped.agg(F.sum("value").alias("total"), count("*").alias("series_count"))


def maintain_traffic_panel(
    samples: DataFrame,
    output_dir: str,
    every: str | None = None,
    allowed_delay: timedelta = ALLOWED_DELAY,
) -> RunningJob:
    """Maintain the traffic ``panel`` for each scrape window, including windows that are still open.

    ``contributions`` stores the latest value per series and window, and the windows affected by a batch are
    re-aggregated from it. Lateness is based on each sample's own delay, so the result doesn't depend on arrival order.
    """
    panel_samples, series_key = _select_panel_samples(samples, allowed_delay)
    on_time_df = _with_window_start(panel_samples)
    keys = [*series_key, "window_start"]
    merge = partial(latest_samples, keys=keys)
    contributions = _open_hourly_bucketed_table(
        merge(on_time_df), f"{output_dir}/contributions", keys
    )
    panel = _open_hourly_bucketed_table(
        _aggregate_panel_totals(on_time_df, "window_start"),
        f"{output_dir}/panel",
        _PANEL_KEY,
    )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        contributions.upsert(batch_df, merge, batch_id)
        panel.write(
            _aggregate_panel_totals(
                contributions.read_latest_groups(["window_start"]), "window_start"
            ),
            batch_id,
        )

    return RunningJob(
        [start(on_time_df, load_batch, f"{output_dir}/checkpoint", every)], panel
    )


def append_closed_panels(
    samples: DataFrame,
    output_dir: str,
    every: str | None = None,
    allowed_delay: timedelta = ALLOWED_DELAY,
) -> RunningJob:
    """Append each window's traffic ``panel`` once the watermark passes it, for consumers that need append-only output.

    State is kept only for open windows. Samples must be streamed in the order they were received; any that
    are behind the watermark are dropped and counted in the query's ``numRowsDroppedByWatermark``.
    """
    panel_samples, series_key = _select_panel_samples(samples, allowed_delay)
    # Watermarks require a timezone-aware timestamp.
    timestamped_df = panel_samples.withColumn("scraped", from_utc_ntz(col("ts")))
    watermarked_df = timestamped_df.withWatermark(
        "scraped", f"{allowed_delay.total_seconds():f} seconds"
    )
    totals = _aggregate_panel_totals(
        latest_samples(watermarked_df, [*series_key, scrape_window("scraped")]),
        "window",
    )
    closed_windows = totals.select(
        to_utc_ntz(col("window.start")).alias("window_start"), *totals.columns[1:]
    )
    panel = _open_hourly_bucketed_table(
        closed_windows, f"{output_dir}/panel", _PANEL_KEY, StoredTable
    )
    return RunningJob(
        [
            start_stateful(
                closed_windows, panel, f"{output_dir}/checkpoint", every, "append"
            )
        ],
        panel,
    )


def account_for_late_samples(
    samples: DataFrame,
    output_dir: str,
    every: str | None = None,
    allowed_delay: timedelta = ALLOWED_DELAY,
) -> RunningJob:
    """Maintain on-time and late sample counts and the maximum delay per cluster and scrape minute in ``lateness``.

    ``arrivals`` stores each sample's delay, deduplicated on ``sample_id`` so that redeliveries aren't counted again.
    """
    delay = col("delay_micros")

    def aggregate_lateness(df: DataFrame) -> DataFrame:
        return df.groupBy("window_start", "cluster").agg(
            count_if(delay <= timedelta_to_micros(allowed_delay)).alias(
                "on_time_samples"
            ),
            count_if(delay > timedelta_to_micros(allowed_delay)).alias("late_samples"),
            floor_div(F.max(delay), 1000).alias("max_delay_ms"),
        )

    delays = _with_window_start(samples.fillna("", "cluster")).select(
        "sample_id",
        "window_start",
        "cluster",
        micros_between(col("ts"), col("received_at")).alias("delay_micros"),
    )
    lateness = _open_hourly_bucketed_table(
        aggregate_lateness(delays),
        f"{output_dir}/lateness",
        ["window_start", "cluster"],
    )
    arrivals = _open_hourly_bucketed_table(
        delays, f"{output_dir}/arrivals", ["sample_id"], StoredTable
    )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        arrivals.insert_new(batch_df, batch_id)
        lateness.write(
            aggregate_lateness(arrivals.read_latest_groups(lateness.keys)), batch_id
        )

    return RunningJob(
        [start(delays, load_batch, f"{output_dir}/checkpoint", every)], lateness
    )


def maintain_instant_vector(
    samples: DataFrame, output_dir: str, every: str | None = None
) -> RunningJob:
    """Upsert the latest sample of each series into ``series``. The state is one row per series."""
    latest_df = latest_samples(select_series(samples)).drop("sample_id")
    table = UpsertTable(
        samples.sparkSession, f"{output_dir}/series", latest_df.schema, SERIES_KEY
    )
    return RunningJob(
        [start_stateful(latest_df, table, f"{output_dir}/checkpoint", every, "update")],
        table,
    )


def is_live(vector: DataFrame, look_back: timedelta = LOOK_BACK) -> Column:
    """Return whether a series in the stored vector was scraped within ``look_back`` of the latest sample.

    Liveness also changes for series with no new samples, so it is computed at read time rather than stored.
    """
    return col("ts") > vector.agg(F.max("ts")).scalar() - lit(look_back)


def maintain_active_counts(
    samples: DataFrame, output_dir: str, every: str | None = None
) -> RunningJob:
    """Maintain per-minute cluster, topic and series count estimates in ``counts``, using three sketches per minute."""
    counts = estimate_active_counts(samples)
    table = _open_hourly_bucketed_table(
        counts, f"{output_dir}/counts", ["window_start"]
    )
    return RunningJob(
        [start_stateful(counts, table, f"{output_dir}/checkpoint", every, "update")],
        table,
    )
