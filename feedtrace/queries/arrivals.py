"""Checks and reports on landed files."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from feedtrace.operators import arrivals
from feedtrace.operators.delivery_timeline import Schedule
from feedtrace.plans.arrivals import release_complete_dates
from feedtrace.sources.streams import stream_table
from feedtrace.sources.tables import read_table, table_path
from feedtrace.streaming.arrivals import watch_arrivals
from feedtrace.streaming.deliveries import DeliveryWatch
from feedtrace.workspace import new_folder

# Default as-of date for the checks, fixed so that results are reproducible.
BUSINESS_DATE = date(2025, 3, 31)
# Default delivery schedule and monitoring end time, fixed for the same reason.
DAILY_SCHEDULE = Schedule(first_due=date(2025, 3, 1), allowed=timedelta(hours=48))
WATCH_END = datetime(2025, 4, 3, 12)


def _read_configs_and_notices(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "landing_configs"), read_table(
        spark, tables_dir, "landed_files"
    )


def list_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the current files under each feed's prefix."""
    return arrivals.feed_listing(*_read_configs_and_notices(spark, tables_dir))


def classify_landed_files(
    spark: SparkSession, tables_dir: str, today: date = BUSINESS_DATE
) -> DataFrame:
    """Classify landed files by naming convention, record type and date, flagging future dates and invalid names."""
    return arrivals.classify_files(
        arrivals.feed_files(*_read_configs_and_notices(spark, tables_dir)), today
    ).select(
        "feed_id",
        "file_key",
        "file_name",
        "status",
        "convention",
        "rec_type",
        "file_date",
        "is_calendar_date",
    )


def precheck_by_date(
    spark: SparkSession, tables_dir: str, today: date = BUSINESS_DATE
) -> DataFrame:
    """Group each feed's files by date and number the complete dates in processing order."""
    return release_complete_dates(
        *_read_configs_and_notices(spark, tables_dir),
        today,
        new_folder(spark, "dated-check"),
    )


def precheck_outcome(
    spark: SparkSession, tables_dir: str, today: date = BUSINESS_DATE
) -> DataFrame:
    """Return the overall result of the per-date precheck for each feed."""
    configs_df, notices_df = _read_configs_and_notices(spark, tables_dir)
    return arrivals.dated_check_result(
        configs_df,
        arrivals.classify_files(arrivals.feed_files(configs_df, notices_df), today),
    )


def precheck_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the file count and file names in each feed's folder."""
    return arrivals.strict_check(*_read_configs_and_notices(spark, tables_dir))


def yesterday_check(
    spark: SparkSession, tables_dir: str, today: date = BUSINESS_DATE
) -> DataFrame:
    """Check that each feed's folder contains yesterday's complete delivery and no other files."""
    return arrivals.yesterday_check(
        *_read_configs_and_notices(spark, tables_dir), today
    )


def missing_deliveries(
    spark: SparkSession, tables_dir: str, today: date = BUSINESS_DATE
) -> DataFrame:
    """Find each feed's missing or incomplete deliveries, month to date as of yesterday."""
    configs_df, notices_df = _read_configs_and_notices(spark, tables_dir)
    classified_df = arrivals.classify_files(
        arrivals.feed_files(configs_df, notices_df), today
    )
    yesterday = today - timedelta(days=1)
    return arrivals.missing_deliveries(
        configs_df, classified_df, yesterday.replace(day=1), yesterday
    )


def approx_arrival_delays(
    spark: SparkSession, tables_dir: str, today: date = BUSINESS_DATE
) -> DataFrame:
    """Compute approximate quantiles of the delay from file date to arrival for each naming convention."""
    return arrivals.arrival_delays(*_read_configs_and_notices(spark, tables_dir), today)


def stream_precheck(
    spark: SparkSession, tables_dir: str, today: date = BUSINESS_DATE
) -> DataFrame:
    """Track the file count and status per feed and date from the stream of arrival notices."""
    configs_df = read_table(spark, tables_dir, "landing_configs")
    notice_stream = stream_table(
        spark, table_path(tables_dir, "landed_files"), "landed_files"
    )
    return watch_arrivals(
        configs_df, notice_stream, today, new_folder(spark, "arrival-watch")
    ).result()


def stream_delivery_watch(
    spark: SparkSession,
    tables_dir: str,
    schedule: Schedule = DAILY_SCHEDULE,
    until: datetime = WATCH_END,
) -> DataFrame:
    """Stream arrival notices and report whenever a delivery becomes overdue or its file count changes."""
    # The table's files are not in chronological order, so read them in one batch and process it by landing time.
    notice_stream = stream_table(
        spark, table_path(tables_dir, "landed_files"), "landed_files", batch_size=2**62
    )
    configs_df = read_table(spark, tables_dir, "landing_configs")
    output_dir = new_folder(spark, "delivery-watch")
    return DeliveryWatch(
        configs_df, notice_stream, schedule, output_dir, until
    ).catch_up()
