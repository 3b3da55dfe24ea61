"""Sink that posts lineage events from the executors to a lineage server over HTTP."""

from __future__ import annotations

import sys
import time
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from http import HTTPStatus, client
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedtrace.session import temporary_settings
from feedtrace.workspace import materialize

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECEIPT_SCHEMA = (
    "event_id string, status_code int, response string, attempts int, accepted boolean"
)

# Events embed full schemas, so an Arrow batch limited only by row count can be very large.
_SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}


@dataclass(frozen=True)
class LineageServer:
    """HTTP client for a lineage server, with endpoint, timeout and retry settings."""

    url: str
    endpoint: str = "/api/v1/lineage"
    timeout_seconds: float = 10.0
    max_attempts: int = 3
    backoff_seconds: float = 0.5

    def __post_init__(self) -> None:
        if urlsplit(self.url).scheme not in ("http", "https"):
            raise ValueError(
                f"A lineage server needs an http or https URL, not {self.url!r}."
            )

    def connect(self) -> client.HTTPConnection:
        """Create a keep-alive connection that opens lazily and reconnects after being closed."""
        parsed_url = urlsplit(self.url)
        connection_cls = (
            client.HTTPSConnection
            if parsed_url.scheme == "https"
            else client.HTTPConnection
        )
        return connection_cls(parsed_url.netloc, timeout=self.timeout_seconds)

    def requests(self, events: DataFrame) -> DataFrame:
        """Select the request columns. Subclasses can override this to pass additional columns to :meth:`send`."""
        return events.select("event_id", "event_json", "queue", "place")

    def send(
        self, connection: client.HTTPConnection, request: dict, attempt: int
    ) -> tuple[int | None, str | None]:
        """Send a single request and return the response status and body. ``attempt`` is 1-based."""
        path = urlsplit(self.url).path.rstrip("/") + self.endpoint
        try:
            connection.request(
                "POST",
                path,
                request["event_json"].encode(),
                {"Content-Type": "application/json"},
            )
            response = connection.getresponse()
            return response.status, response.read().decode(errors="replace")
        except (OSError, client.HTTPException) as error:
            connection.close()
            return None, f"{type(error).__name__}: {error}"

    def post(self, connection: client.HTTPConnection, request: dict) -> dict:
        """Post an event, retrying transient failures, and return its receipt (null status if there is no response)."""
        attempts = 1
        status, response = self.send(connection, request, attempts)
        while attempts < self.max_attempts and _is_retryable(status):
            time.sleep(self.backoff_seconds * 2 ** (attempts - 1))
            attempts += 1
            status, response = self.send(connection, request, attempts)
        accepted = status == HTTPStatus.CREATED
        return {
            "status_code": status,
            "response": response,
            "attempts": attempts,
            "accepted": accepted,
        }


def _is_retryable(status: int | None) -> bool:
    """Return whether the status indicates a network error, rate limiting or a server error."""
    return (
        status is None
        or status == HTTPStatus.TOO_MANY_REQUESTS
        or status >= HTTPStatus.INTERNAL_SERVER_ERROR
    )


def post_events(
    events: DataFrame, server: LineageServer, connections: int
) -> DataFrame:
    """Post each ``event_id, event_json`` row and return one receipt per event. ``accepted`` means HTTP 201.

    Events in the same ``queue`` share a connection and are sent in ``place`` order. A failed event doesn't affect the
    others. ``connections`` caps the number of concurrent requests. Events are posted eagerly, and the receipts are
    materialized in the shared folder. A retried task resends its events, so the server should deduplicate by event id.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECEIPT_SCHEMA))

    def post_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(server.connect()) as connection:
            for batch in batches:
                requests = (
                    batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)
                )
                receipts = [
                    server.post(connection, req) | {"event_id": req["event_id"]}
                    for req in requests
                ]
                yield pa.RecordBatch.from_pylist(receipts, schema)

    partitioned_df = server.requests(events).repartition(connections, xxhash64("queue"))
    sorted_df = partitioned_df.sortWithinPartitions("place", "event_id").drop(
        "queue", "place"
    )
    with temporary_settings(events.sparkSession, _SMALL_BATCH_SETTINGS):
        return materialize(sorted_df.mapInArrow(post_batches, RECEIPT_SCHEMA))
