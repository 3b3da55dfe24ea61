"""Helpers for starting a streaming job and reading its result."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedtrace.session import temporary_settings
from feedtrace.sinks.stored_table import StoredTable

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count would require a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = Lock()


@dataclass(frozen=True)
class RunningJob:
    """A job's streaming queries and their output table, which can be read while they run."""

    queries: Sequence[StreamingQuery]
    table: StoredTable

    def result(self) -> DataFrame:
        """Wait for the queries to terminate, then read the output table."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            self.stop()
        return self.table.read()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


@contextmanager
def _apply_stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults while a starting query clones the session."""
    with _query_start_lock:
        settings = {
            key: spark.conf.get(key, default)
            for key, default in STATE_STORE_SETTINGS.items()
        }
        with temporary_settings(spark, settings):
            yield


def start(
    stream: DataFrame,
    load_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``load_batch``, resuming from ``checkpoint_dir``.

    ``every`` is the trigger interval, such as ``"60 seconds"``; without it, the query stops once it has caught up.
    State is stored off-heap in RocksDB unless the session configures another provider. Batch IDs serve as the load
    numbers of the job's tables, so a checkpoint and its tables must be retained or deleted together.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
    )
    with _apply_stream_settings(stream.sparkSession):
        return writer.foreachBatch(load_batch).start()


def start_stateful(
    stream: DataFrame,
    table: StoredTable,
    checkpoint_dir: str,
    every: str | None,
    output_mode: str,
) -> StreamingQuery:
    """Start a query that writes the output of a stateful stream to ``table``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < table.next_load():
            # The batch was already written before a restart, but it must still be computed to advance the state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.write(batch_df, batch_id)

    return start(stream, write_batch, checkpoint_dir, every, output_mode)
