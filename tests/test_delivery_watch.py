"""The delivery monitor emits reports as time advances, exactly once across failures and restarts."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from feedtrace.functions.times import first_date_on_or_after
from feedtrace.operators.delivery_timeline import Schedule
from feedtrace.queries.arrivals import DAILY_SCHEDULE, WATCH_END
from feedtrace.queries.arrivals_sql import DELIVERY_REPORTS
from feedtrace.sources.streams import stream_table
from feedtrace.sources.tables import read_table
from feedtrace.streaming.deliveries import DeliveryWatch
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_rows,
    query_duckdb,
    stop_before_commit,
    read_table_rows,
    write_rows,
)
from tests.test_streaming import delete_last_commit

PATTERNS = [r"\w_(\d{4})_(\d{8})(?:_\d{8})?", r"\w_(\d{4})_\d{8}_(\d{8})"]


def march_datetime(day: int, hour: int = 0) -> datetime:
    return datetime(2025, 3, 1) + timedelta(days=day - 1, hours=hour)


@pytest.fixture
def watch(spark, tmp_path):
    """Return a factory that writes file notifications and creates a monitor for a two-file daily feed and an idle feed."""
    conventions = [{"name": pattern, "pattern": pattern} for pattern in PATTERNS]
    base_config = {"bucket": "b", "file_count": 2, "naming_conventions": conventions}
    configs = [
        {**base_config, "feed_id": 1, "prefix": "in/"},
        {**base_config, "feed_id": 2, "prefix": "silent/"},
    ]

    def create_monitor(
        files: dict[str, datetime], until: datetime | None
    ) -> DeliveryWatch:
        notifications = [
            {"bucket": "b", "file_key": f"in/{name}", "landed_at": landed_at}
            for name, landed_at in files.items()
        ]
        write_rows(
            tmp_path / f"source/{len([*tmp_path.glob('source/*')])}.parquet",
            "landed_files",
            notifications,
        )
        stream_df = stream_table(spark, str(tmp_path / "source"), "landed_files")
        schedule = Schedule(date(2025, 3, 30), timedelta(hours=30))
        return DeliveryWatch(
            create_df(spark, "landing_configs", configs),
            stream_df,
            schedule,
            str(tmp_path / "out"),
            until,
        )

    return create_monitor


def test_pending_files_and_deadlines_persist_across_restart(watch):
    initial_files = {
        "a_9000_20250330": march_datetime(28),
        "b_9000_20250399": march_datetime(28),
        "c_9000_20250331_20250330": march_datetime(30, 2),
    }
    expected = [
        (1, "20250330", march_datetime(30), "too_few", 1),
        (1, "20250330", march_datetime(30, 2), "complete", 2),
    ]
    assert_rows_equal(
        watch(initial_files, until=march_datetime(30, 2)).catch_up(), expected
    )
    expected += [
        (1, "20250330", march_datetime(31), "too_few", 1),
        (1, "20250331", march_datetime(31), "too_few", 1),
        (1, "20250330", march_datetime(31, 6), "overdue", 1),
        (2, "20250330", march_datetime(31, 6), "overdue", 0),
        (1, "20250399", march_datetime(32), "too_few", 1),
    ]
    assert_rows_equal(
        watch({}, until=march_datetime(32)).keep_running(
            pause=timedelta(milliseconds=100)
        ),
        expected,
    )


def test_groups_equal_timestamps_across_batches_and_counts_late_notifications_at_monitor_time(
    watch,
):
    assert_rows_equal(
        watch({"a_9000_20250330": march_datetime(31, 6)}, until=None).catch_up(), []
    )
    next_batch = {
        "b_9000_20250330": march_datetime(31, 6),
        "a_9000_20250330": march_datetime(31, 7),
        "a_9000_20250302": march_datetime(2),
    }
    reports_df = watch(
        {**next_batch, "d_9000_20250330": march_datetime(31, 9)},
        until=march_datetime(31, 8),
    ).catch_up()
    expected = [
        (1, "20250330", "complete", 2),
        (1, "20250302", "too_few", 1),
        (2, "20250330", "overdue", 0),
    ]
    assert_rows_equal(
        reports_df, [(*row[:2], march_datetime(31, 6), *row[2:]) for row in expected]
    )


def test_reports_exactly_once_despite_failures_before_commit(
    spark, awkward_dir, tmp_path
):
    notifications = sorted(
        read_table_rows(awkward_dir, "landed_files"), key=lambda row: row["landed_at"]
    )
    configs_df = read_table(spark, awkward_dir, "landing_configs")
    source_dir = tmp_path / "source"
    midpoint = len(notifications) // 2

    def run_monitor(until: datetime | None = None):
        stream_df = stream_table(spark, str(source_dir), "landed_files")
        return DeliveryWatch(
            configs_df, stream_df, DAILY_SCHEDULE, str(tmp_path / "out"), until
        ).catch_up()

    write_rows(source_dir / "0.parquet", "landed_files", notifications[:midpoint])
    initial_reports = collect_rows(run_monitor())
    delete_last_commit(tmp_path / "out")
    write_rows(
        source_dir / "1.parquet",
        "landed_files",
        notifications[midpoint:] + notifications[:40],
    )
    for _ in range(4):
        with stop_before_commit(after=1), pytest.raises(
            StreamingQueryException, match="Stop"
        ):
            run_monitor(WATCH_END)
    expected = query_duckdb(awkward_dir, DELIVERY_REPORTS)
    assert_rows_equal(run_monitor(WATCH_END), expected)
    assert initial_reports and all(report in expected for report in initial_reports)


def test_invalid_date_rolls_forward_to_next_valid_date(spark):
    expected = {
        "20240229": "2024-02-29",
        "20250229": "2025-03-01",
        "20250300": "2025-03-01",
        "20250031": "2025-01-01",
    }
    expected |= {
        "20251232": "2026-01-01",
        "20251301": "2026-01-01",
        "99999999": "+10000-01-01",
        "00000000": "0000-01-01",
    }
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert_rows_equal(
        df.withColumn("day", first_date_on_or_after(col("text")).cast("string")),
        expected.items(),
    )
