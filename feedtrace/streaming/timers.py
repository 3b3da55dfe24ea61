"""Per-key event-time timers: rows registered by one batch that fire in the batch whose clock passes their ``moment``.

The timers and the clock are stored tables with one load per micro-batch, so a batch replayed after a restart fires
exactly the same timers. Unlike the timeouts of a stateful Python function, they fire as a DataFrame: a skewed key
is aggregated across tasks like any other, and no watermark drops late data.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit
from pyspark.sql.types import StructType

from feedtrace.functions.times import timedelta_to_micros
from feedtrace.sinks.stored_table import StoredTable, UpsertTable

_MIN_TIMESTAMP_MICROS = -(2**62)
_CLOCK_SCHEMA = "clock int, start bigint, stop bigint"


class Timers:
    """Stores timers as rows with the given ``schema``, each due at its ``moment`` in epoch microseconds.

    A batch first calls :meth:`advance`, then :meth:`set` and :meth:`due`. Timers are bucketed by the week in which they
    are due, so firing them skips past and far-future buckets.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self._spark = spark
        self._ticks = f"{folder}/ticks"
        self._clock = UpsertTable(
            spark, f"{folder}/clock", StructType.fromDDL(_CLOCK_SCHEMA), ["clock"]
        )
        week_micros = timedelta_to_micros(timedelta(weeks=1))
        self._pending = StoredTable(
            spark, f"{folder}/pending", schema, schema.names, col("moment"), week_micros
        )

    def tick(self, *timestamps: int) -> None:
        """Emit heartbeat timestamps to the :meth:`ticks` stream, to advance the clock while the source is idle."""
        df = self._spark.range(1, numPartitions=1).select(
            explode(lit(list(timestamps)).cast("array<bigint>"))
        )
        df.toDF("moment").write.parquet(self._ticks, mode="append")

    def ticks(self) -> DataFrame:
        """Return a stream with one ``moment`` per tick, to union with the job's input stream."""
        self.tick()
        return self._spark.readStream.schema("moment bigint").parquet(self._ticks)

    def passed(self) -> range:
        """Return the time range that the clock advanced through in the latest batch."""
        clock = self._clock.read_latest().first()
        return (
            range(clock.start, clock.stop)
            if clock
            else range(_MIN_TIMESTAMP_MICROS, _MIN_TIMESTAMP_MICROS)
        )

    def advance(self, batch_df: DataFrame, event_time: Column, batch_id: int) -> range:
        """Advance the clock to the batch's maximum ``event_time`` and return the elapsed time range.

        The upper bound is exclusive, since the next batch may have more rows at that time. The clock is monotonic.
        """
        if batch_id >= self._clock.next_load():
            start = lit(self.passed().stop).cast("bigint")
            updated_clock = batch_df.agg(
                lit(0), start, greatest(start, F.max(event_time))
            )
            self._clock.write(updated_clock.toDF(*self._clock.schema.names), batch_id)
        return self.passed()

    def set(self, timers: DataFrame, batch_id: int) -> None:
        """Register a batch's timers. None may be due before the start of the batch's time range."""
        self._pending.write(timers, batch_id)

    def due(self, time_range: range) -> DataFrame:
        return self._pending.read_periods(time_range)
