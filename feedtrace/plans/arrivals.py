"""Validation checks that run before a feed's landed files are processed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedtrace.operators import arrivals
from feedtrace.sinks.files import write_json, write_parquet, write_report
from feedtrace.workspace import Snapshot, run_concurrently


class ArrivalError(Exception):
    """Raised when a feed's landing directory fails the strict check."""


def release_complete_dates(
    configs: DataFrame, notifications: DataFrame, today: date, output_dir: str
) -> DataFrame:
    """Group each feed's files by date, write the result to ``deliveries`` and return it.

    ``released`` lists the complete dates in processing order, and ``naming_errors`` lists the files that match no
    naming convention. Files dated after ``today`` and dates with an unexpected file count are deferred to a later run.
    """
    files = arrivals.classify_files(arrivals.feed_files(configs, notifications), today)
    files = files.select(
        "feed_id", "file_count", "file_key", "file_name", "status", "file_date"
    )

    def write_deliveries() -> DataFrame:
        deliveries = write_parquet(
            arrivals.group_deliveries(classified), f"{output_dir}/deliveries"
        )
        complete_deliveries = deliveries.dropna(subset="process_order").orderBy(
            "feed_id", "process_order"
        )
        write_json(
            complete_deliveries.select(
                "feed_id", "process_order", "file_date", "file_names"
            ),
            f"{output_dir}/released",
        )
        return deliveries

    def report_naming_errors() -> None:
        write_report(
            arrivals.naming_errors(classified),
            f"{output_dir}/naming_errors",
            "Badly named files",
        )

    with Snapshot(files) as classified:
        return run_concurrently(
            configs.sparkSession, write_deliveries, report_naming_errors
        )[0]


def require_complete_folder(
    configs: DataFrame, notifications: DataFrame, feed_id: int
) -> str:
    """Run the strict check for one feed and return its message, or raise :class:`ArrivalError` if it fails."""
    result = arrivals.strict_check(
        configs.filter(col("feed_id") == feed_id), notifications
    ).first()
    if result is None:
        raise ArrivalError(f"There is no feed {feed_id}.")
    if result.status != "ok":
        raise ArrivalError(result.message)
    return result.message
