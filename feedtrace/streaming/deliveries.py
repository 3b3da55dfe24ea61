"""Delivery monitoring for all feeds, with timers that fire even when no notices arrive."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, max_by, size, unix_date
from pyspark.sql.types import StructType

from feedtrace.functions.times import (
    epoch_micros,
    first_date_on_or_after,
    timedelta_to_micros,
    datetime_to_epoch_micros,
    utc_now,
)
from feedtrace.operators.arrivals import feed_files, with_file_name_dates
from feedtrace.operators.delivery_timeline import (
    DELIVERY_KEY,
    Schedule,
    compute_file_count_deltas,
    build_delivery_reports,
)
from feedtrace.sinks.stored_table import StoredTable, UpsertTable
from feedtrace.streaming.runner import RunningJob, start
from feedtrace.streaming.timers import Timers
from feedtrace.workspace import materialize, scratch_space

_POLL_INTERVAL = "2 seconds"
_FILE_SCHEMA = "feed_id bigint, file_key string, first_landed_at timestamp_ntz, dates array<string>"
_CHANGE_SCHEMA = "feed_id bigint, file_date string, moment bigint, change bigint"
_COUNT_SCHEMA = "feed_id bigint, file_date string, found bigint"
_REPORT_SCHEMA = "feed_id bigint, file_date string, reported_at timestamp_ntz, status string, found bigint"


class DeliveryWatch:
    """Appends a row to ``reports`` whenever a delivery's file count changes, and once if it is overdue.

    The event-time clock follows the ``landed_at`` of the notices, capped at ``until`` and the current time. A file's
    first notice sets a timer for each time at which it starts or stops being counted, so a future-dated file is counted
    from the start of its date. Deadlines come from ``schedule``, even for feeds that send nothing. ``counts`` holds the
    current file count of every delivery.

    Reports are append-only. If notices arrive in landing order, duplicates, batch boundaries and restarts don't affect
    the result. A file whose first notice arrives behind the clock is counted from the clock's current time.
    """

    def __init__(
        self,
        configs: DataFrame,
        notices: DataFrame,
        schedule: Schedule,
        output_dir: str,
        until: datetime | None = None,
    ):
        spark = notices.sparkSession
        from_ddl = StructType.fromDDL
        self._configs = configs
        self._schedule = schedule
        self._checkpoint = f"{output_dir}/checkpoint"
        self._end = None if until is None else datetime_to_epoch_micros(until) + 1
        self._timers = Timers(spark, f"{output_dir}/timers", from_ddl(_CHANGE_SCHEMA))
        timestamped_notices = notices.withColumn(
            "moment", epoch_micros(col("landed_at"))
        )
        self._stream = timestamped_notices.unionByName(
            self._timers.ticks(), allowMissingColumns=True
        )

        file_day, delivery_day = (
            unix_date(first_date_on_or_after(F.expr(expr)))
            for expr in ("dates[0]", "file_date")
        )
        self._files = StoredTable(
            spark,
            f"{output_dir}/files",
            from_ddl(_FILE_SCHEMA),
            ["feed_id", "file_key"],
            file_day,
            7,
        )
        self._counts = UpsertTable(
            spark,
            f"{output_dir}/counts",
            from_ddl(_COUNT_SCHEMA),
            DELIVERY_KEY,
            delivery_day,
            7,
        )
        report_key = [*DELIVERY_KEY, "reported_at", "status"]
        report_time = epoch_micros(col("reported_at"))
        week_micros = timedelta_to_micros(timedelta(weeks=1))
        self.reports = StoredTable(
            spark,
            f"{output_dir}/reports",
            from_ddl(_REPORT_SCHEMA),
            report_key,
            report_time,
            week_micros,
        )

    def _limited(self, timestamp: datetime) -> int:
        return min(
            datetime_to_epoch_micros(timestamp),
            self._end or datetime_to_epoch_micros(timestamp),
        )

    def _load_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Each table is written before the tables it reads, so a retried batch sees the same state as the first attempt.
        with scratch_space(batch_df.sparkSession):
            time_range = self._timers.advance(
                batch_df, least("moment", lit(self._limited(utc_now()))), batch_id
            )
            files = with_file_name_dates(feed_files(self._configs, batch_df)).filter(
                size("dates") > 0
            )
            self._files.insert_new(files.select(*self._files.schema.names), batch_id)
            effective_landed_at = greatest(
                epoch_micros(col("first_landed_at")), lit(time_range.start)
            )
            self._timers.set(
                compute_file_count_deltas(
                    self._files.read_latest(), effective_landed_at
                ),
                batch_id,
            )

            deltas = self._timers.due(time_range)
            deadlines = self._schedule.deadlines(self._configs, time_range)
            affected_keys = materialize(
                deltas.select(*DELIVERY_KEY)
                .union(deadlines.select(*DELIVERY_KEY))
                .distinct()
            )
            previous_counts = self._counts.read_matching(affected_keys, DELIVERY_KEY)
            self.reports.write(
                build_delivery_reports(
                    self._configs, deltas, deadlines, previous_counts
                ),
                batch_id,
            )
            counts = (
                self.reports.read_latest()
                .groupBy(*DELIVERY_KEY)
                .agg(max_by("found", "reported_at").alias("found"))
            )
            self._counts.write(counts, batch_id)

    def _start(self, every: str | None = None) -> RunningJob:
        return RunningJob(
            [start(self._stream, self._load_batch, self._checkpoint, every)],
            self.reports,
        )

    def _has_ended(self) -> bool:
        return self._end is not None and self._timers.passed().stop >= self._end

    def catch_up(self) -> DataFrame:
        """Process the pending notices, advance the clock to ``until`` if it is set, and return all reports."""
        reports = self._start().result()
        if self._end is None or self._has_ended():
            return reports
        self._timers.tick(self._end)
        return self._start().result()

    def keep_running(
        self, pause: timedelta, grace_period: timedelta = timedelta(minutes=10)
    ) -> DataFrame:
        """Run until the clock reaches ``until``, or indefinitely if it isn't set, and return all reports.

        Notices are processed as they arrive. After each ``pause``, once none are pending, the clock advances to the
        current time minus ``grace_period``, the time allowed for a notice to arrive.
        """
        job = self._start(every=_POLL_INTERVAL)
        (query,) = job.queries
        try:
            while query.isActive:
                query.processAllAvailable()
                self._timers.tick(self._limited(utc_now() - grace_period))
                query.processAllAvailable()
                if self._has_ended():
                    break
                query.awaitTermination(pause.total_seconds())
        finally:
            job.stop()
        return job.result()
