"""Streaming arrival check for dated files, updated incrementally as notices arrive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_date

from feedtrace.functions.times import parse_compact_date, utc_now
from feedtrace.operators.arrivals import (
    classify_files,
    delivery_status,
    feed_files,
    has_status,
    naming_errors,
)
from feedtrace.sinks.stored_table import StoredTable, UpsertTable, hash_period
from feedtrace.streaming.runner import RunningJob, start
from feedtrace.workspace import Snapshot, run_concurrently

_FILE_KEY = ["feed_id", "file_key"]
_DELIVERY_KEY = ["feed_id", "file_date"]


def _merge_files(files: DataFrame) -> DataFrame:
    return files.groupBy(*_FILE_KEY, "file_date").agg(
        F.max("file_count").alias("file_count"),
        F.max("last_landed_at").alias("last_landed_at"),
    )


def _count_deliveries(files: DataFrame) -> DataFrame:
    return files.groupBy(*_DELIVERY_KEY).agg(
        count("*").alias("found"),
        delivery_status(count("*"), F.max("file_count")).alias("status"),
        F.max("last_landed_at").alias("last_landed_at"),
    )


def _open_weekly_bucketed_table(
    df: DataFrame, folder: str, keys: list[str]
) -> UpsertTable:
    """Open a table bucketed by the week of ``file_date``. Invalid dates all share one bucket."""
    epoch_day = unix_date(parse_compact_date(col("file_date")))
    return UpsertTable(
        df.sparkSession, folder, df.schema, keys, epoch_day, bucket_size=7
    )


def watch_arrivals(
    configs: DataFrame,
    notices: DataFrame,
    today: date | None,
    output_dir: str,
    every: str | None = None,
) -> RunningJob:
    """Maintain the file count and status per feed and date in ``deliveries``, from a stream of notices.

    ``files`` stores each dated file once, regardless of duplicate notices, and the dates affected by a batch are
    recounted from it. A late extra file therefore reverts a ``complete`` status. Files with invalid names are
    appended to ``naming_errors`` as they arrive.

    A file dated after ``today`` isn't counted unless another notice for it arrives later. For a long-running job, pass
    ``None`` to check each batch against its UTC processing date.
    """
    spark = notices.sparkSession

    def classify_notices(df: DataFrame) -> DataFrame:
        files = classify_files(feed_files(configs, df), today or utc_now().date())
        return files.select(
            *_FILE_KEY,
            "file_name",
            "status",
            "file_date",
            "file_count",
            "last_landed_at",
        )

    schema_df = classify_notices(notices)
    files = _open_weekly_bucketed_table(
        _merge_files(schema_df), f"{output_dir}/files", _FILE_KEY
    )
    deliveries = _open_weekly_bucketed_table(
        _count_deliveries(schema_df), f"{output_dir}/deliveries", _DELIVERY_KEY
    )
    feed_hash = hash_period("feed_id")
    errors = StoredTable(
        spark,
        f"{output_dir}/naming_errors",
        naming_errors(schema_df).schema,
        _FILE_KEY,
        feed_hash,
    )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        def update_deliveries() -> None:
            files.upsert(arrivals.filter(has_status("dated")), _merge_files, batch_id)
            deliveries.write(
                _count_deliveries(files.read_latest_groups(_DELIVERY_KEY)), batch_id
            )

        with Snapshot(classify_notices(batch_df)) as arrivals:
            run_concurrently(
                batch_df.sparkSession,
                update_deliveries,
                lambda: errors.insert_new(naming_errors(arrivals), batch_id),
            )

    return RunningJob(
        [start(notices, load_batch, f"{output_dir}/checkpoint", every)], deliveries
    )
