"""Tests for event delivery using the real HTTP client and a fake socket, with no network access."""

from __future__ import annotations

import io
import json
import sys
import tracemalloc
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from http.client import HTTPConnection

import pyarrow as pa
import pytest
from pyspark import TaskContext, cloudpickle

from feedtrace import cli
from feedtrace.plans.event_log import deliver_events
from feedtrace.sinks.files import write_events
from feedtrace.sinks.lineage_server import LineageServer, post_events
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_rows,
    read_json_lines,
    write_files,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ScriptedSocket:
    """Fake socket that returns each event's next scripted status and the request line; ``None`` resets the connection."""

    def __init__(self, script: dict):
        self.script, self.sent = script, b""

    def sendall(self, data: bytes) -> None:
        self.sent += data

    def makefile(self, mode: str) -> io.BytesIO:
        (head, body), self.sent = self.sent.split(b"\r\n\r\n"), b""
        status = self.script[json.loads(body)["id"]].pop(0)
        if status is None:
            raise ConnectionResetError("dropped")
        request_line = head.splitlines()[0]
        return io.BytesIO(
            b"HTTP/1.1 %d Scripted\r\nContent-Length: %d\r\n\r\n%s"
            % (status, len(request_line), request_line)
        )

    def close(self) -> None:
        pass


@dataclass(frozen=True)
class ScriptedServer(LineageServer):
    url: str = "http://lineage.invalid/base/"
    backoff_seconds: float = 0.0
    script: dict = field(default_factory=dict)

    def connect(self) -> HTTPConnection:
        connection = super().connect()
        connection.connect = lambda: setattr(
            connection, "sock", ScriptedSocket(self.script)
        )
        return connection


def create_events_df(spark, event_ids: str):
    event = {
        "event_time": datetime(2025, 3, 1),
        "job_namespace": "é",
        "job_name": "load",
    }
    return create_df(
        spark,
        "lineage_events",
        [{"event_id": event_id, **event} for event_id in event_ids],
    )


def test_reports_failures_and_resends_only_failed_events(spark, tmp_path, caplog):
    events_df = create_events_df(spark, "aabcdef")
    script = {
        "a": [201],
        "b": [400],
        "c": [None, 503, 201],
        "d": [200],
        "e": [None] * 3,
        "f": [500] * 3,
    }
    receipts_df = deliver_events(
        events_df, ScriptedServer(script=script), str(tmp_path), connections=1
    )
    request_line = "POST /base/api/v1/lineage HTTP/1.1"
    assert_rows_equal(
        receipts_df,
        [
            ("a", 201, request_line, 1, True),
            ("b", 400, request_line, 1, False),
            ("c", 201, request_line, 3, True),
            ("d", 200, request_line, 1, False),
            ("e", None, "ConnectionResetError: dropped", 3, False),
            ("f", 500, request_line, 3, False),
        ],
    )
    assert sorted(
        row["event_id"] for row in read_json_lines(tmp_path / "failures")
    ) == list("bdef")
    assert "Events not accepted: 4" in caplog.text

    receipts_df = deliver_events(
        events_df,
        ScriptedServer(script={event_id: [201] for event_id in "bdef"}),
        str(tmp_path),
    )
    assert_rows_equal(
        receipts_df.select("event_id", "accepted"),
        [(event_id, True) for event_id in "abcdef"],
    )


@dataclass(frozen=True)
class CountingServer(LineageServer):
    """Fake server that returns the partition ID and per-task request number. Rejects only staging events."""

    url: str = "http://lineage.invalid"
    seen: list = field(default_factory=list)

    def send(
        self, connection: HTTPConnection, request: dict, attempt: int
    ) -> tuple[int, str]:
        event = json.loads(request["event_json"])
        self.seen.append(event["id"])
        status = 422 if event["job"]["name"].startswith("Account") else 201
        return status, json.dumps(
            {
                "task": TaskContext.get().partitionId(),
                "number": len(self.seen),
                "event": event,
            }
        )


def assert_sent_in_order(receipts: list[dict]) -> None:
    responses = [json.loads(receipt["response"]) for receipt in receipts]
    assert len({response["task"] for response in responses}) == 1
    assert responses == sorted(responses, key=lambda response: response["number"])


def test_sends_run_events_over_one_connection_in_event_time_order(spark, tmp_path):
    steps = [("z", "START", 1), ("a", "RUNNING", 1), ("m", "COMPLETE", 2)]
    rows = [
        {
            "event_id": f"{prefix}{run_id}",
            "event_type": event_type,
            "event_time": datetime(2025, 3, day),
            "run_id": str(run_id),
        }
        for run_id in range(20)
        for prefix, event_type, day in steps
    ]
    events_df = create_df(
        spark, "lineage_events", [{**row, "job_name": "load"} for row in rows]
    )
    receipts = {
        row["event_id"]: row
        for row in collect_rows(
            deliver_events(events_df, CountingServer(), str(tmp_path))
        )
    }
    for run_id in range(20):
        assert_sent_in_order([receipts[f"{prefix}{run_id}"] for prefix, _, _ in steps])


@dataclass(frozen=True)
class MemoryReportingServer(LineageServer):
    """Fake server that returns the event size and the worker's combined Python and Arrow memory usage in bytes."""

    url: str = "http://lineage.invalid"

    def connect(self) -> HTTPConnection:
        # Warm up Arrow so the modules imported by its first conversion are not measured.
        pa.array([0])
        tracemalloc.start()
        connection = super().connect()
        connection.close = tracemalloc.stop
        return connection

    def send(
        self, connection: HTTPConnection, request: dict, attempt: int
    ) -> tuple[int, str]:
        allocated_bytes = (
            tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes()
        )
        return 201, json.dumps([len(request["event_json"]), allocated_bytes])


def test_worker_memory_stays_bounded_for_long_queue_of_large_events(spark):
    columns = [
        "string(id) AS event_id",
        "repeat(sha1(string(id)), 2500) AS event_json",
        "0 AS queue",
        "id AS place",
    ]
    receipts = collect_rows(
        post_events(
            spark.range(600).selectExpr(*columns),
            MemoryReportingServer(),
            connections=1,
        )
    )
    event_sizes, allocated_bytes = zip(
        *(json.loads(receipt["response"]) for receipt in receipts)
    )
    assert sorted(int(receipt["event_id"]) for receipt in receipts) == list(range(600))
    assert set(event_sizes) == {100_000} and max(allocated_bytes) < 10 * 2**20


def test_cli_publishes_delivers_and_bundles_lineage(spark, tmp_path, monkeypatch):
    datasets = [
        "Account-9000-Staging",
        "Account-9004-Staging",
        "9004-transpose",
        "output-extract",
    ]
    body = "Column Name,Rec_type\nA,9000\nB,9004\n"
    specs_dir = write_files(
        tmp_path / "specs",
        {f"{namespace}/{name}.csv": body for namespace in "xy" for name in datasets},
    )
    monkeypatch.setattr(cli, "LineageServer", CountingServer)
    cli.main(
        f"publish-lineage --specs {specs_dir} --server http://x.invalid --output {tmp_path}/out".split()
    )

    labels = ["Account-Staging-9000", "9004-Account-Staging", "9004-transpose"]
    labels += ["Intermediate-9000", "Intermediate-9004", "Final Output"]
    receipts_df = spark.read.parquet(f"{tmp_path}/out/receipts").orderBy("send_order")
    bundles = {
        bundle["Final Output"]["job"]["namespace"]: bundle
        for bundle in read_json_lines(tmp_path / "out/bundles")
    }
    for namespace in "xy":
        receipts = collect_rows(
            receipts_df.filter(receipts_df["namespace"] == namespace)
        )
        assert [(row["send_order"], row["label"]) for row in receipts] == list(
            enumerate(labels, 1)
        )
        assert_sent_in_order(receipts)
        assert bundles[namespace] == {
            row["label"]: json.loads(row["response"])["event"] for row in receipts
        }
    failures = [
        (row["label"], row["status_code"])
        for row in read_json_lines(tmp_path / "out/failures")
    ]
    assert sorted(failures) == sorted((label, 422) for label in labels[:2] * 2)


def test_cli_delivers_saved_events(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        cli, "LineageServer", partial(ScriptedServer, script={"a": [201], "b": [422]})
    )
    write_events(create_events_df(spark, "ab"), f"{tmp_path}/events")
    cli.main(
        f"deliver-events --events {tmp_path}/events --server http://x.invalid --output {tmp_path}/sent".split()
    )
    assert [
        (row["event_id"], row["status_code"])
        for row in read_json_lines(tmp_path / "sent/failures")
    ] == [("b", 422)]


def test_server_requires_http_url():
    with pytest.raises(ValueError, match="http or https"):
        LineageServer("lineage.invalid:5000")
