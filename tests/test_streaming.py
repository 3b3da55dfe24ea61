"""Test that streaming jobs match batch results regardless of micro-batch boundaries, arrival order and restarts."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from feedtrace.operators.cardinality import estimate_active_counts
from feedtrace.queries import arrivals_sql, metrics_sql, topics_sql
from feedtrace.sinks import key_filters
from feedtrace.sinks.stored_table import StoredTable
from feedtrace.sources.streams import convert_kafka_records, stream_table
from feedtrace.sources.tables import read_table
from feedtrace.streaming import arrivals, metrics, topics
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    collect_rows,
    query_duckdb,
    stop_before_commit,
    read_table_rows,
    write_rows,
)


def delete_last_commit(output: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in output.glob("checkpoint/**/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in [str(last_batch_id), f".{last_batch_id}.crc"]:
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def bumpy_run(awkward_dir, tmp_path):
    """Run a job on out-of-order, overlapping batches, simulating crashes before the table and checkpoint commits."""

    def run(table: str, start_job):
        rows = read_table_rows(awkward_dir, table)
        source = tmp_path / "source"
        output = tmp_path / "out"
        write_rows(source / "0.parquet", table, rows[0::3])
        start_job(str(source), output_dir=str(output)).result()
        write_rows(source / "1.parquet", table, rows[1::3] + rows[:40])
        with stop_before_commit(), pytest.raises(StreamingQueryException, match="Stop"):
            start_job(str(source), output_dir=str(output)).result()
        start_job(str(source), output_dir=str(output)).result()
        delete_last_commit(output)
        write_rows(source / "2.parquet", table, rows[2::3] + rows[:40])
        return start_job(str(source), output_dir=str(output)).result()

    return run


def bind_sample_stream(spark, job):
    return lambda source, output_dir: job(
        stream_table(spark, source, "metric_samples"), output_dir
    )


def test_topic_replay(spark, awkward_dir, bumpy_run):
    result = bumpy_run(
        "topic_messages", partial(topics.replay_topic, spark, topic="ledger-postings")
    )
    assert_rows_equal(result, query_duckdb(awkward_dir, topics_sql.REPLAYED_MESSAGES))


def test_sample_ingestion(spark, awkward_dir, bumpy_run, tmp_path):
    result = bumpy_run(
        "topic_messages", partial(topics.ingest_samples, spark, topic="broker-samples")
    )
    valid = list(brute_force.stream_ingest_samples(awkward_dir))
    assert_rows_equal(result.drop("sent_at"), valid)
    invalid = set(brute_force.read_topic_payloads(awkward_dir, "broker-samples")) - {
        row[:2] for row in valid
    }
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out/rejected")).select(
            "partition_no", "offset_no"
        ),
        invalid,
    )


def test_lineage_edges(spark, awkward_dir, bumpy_run, tmp_path):
    result = bumpy_run(
        "topic_messages",
        partial(topics.ingest_lineage_edges, spark, topic="lineage-events"),
    )
    assert_rows_equal(result, brute_force.stream_lineage_edges(awkward_dir))
    payloads = brute_force.read_topic_payloads(awkward_dir, "lineage-events")
    malformed = [position for position, event in payloads.items() if event is None]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out/rejected")).select(
            "partition_no", "offset_no"
        ),
        malformed,
    )


def make_lineage_message(offset: int, fields: range, event_id: str = "e") -> dict:
    lineage = {
        f"f{n}": {"inputFields": [{"namespace": "n", "name": "in", "field": "x"}]}
        for n in fields
    }
    outputs = [
        {
            "namespace": "n",
            "name": "out",
            "facets": {"columnLineage": {"fields": lineage}},
        }
    ]
    payload = json.dumps({"id": event_id, "eventType": "COMPLETE", "outputs": outputs})
    return {"topic": "t", "partition_no": 0, "offset_no": offset, "payload": payload}


def test_resent_and_corrected_events_add_only_new_edges_with_one_state_row_per_digest(
    spark, tmp_path
):
    state_rows_updated = []
    for offset, fields in enumerate([range(50), range(50), range(40, 60)]):
        write_rows(
            tmp_path / f"source/{offset}.parquet",
            "topic_messages",
            [make_lineage_message(offset, fields)],
        )
        job = topics.ingest_lineage_edges(
            spark, str(tmp_path / "source"), "t", str(tmp_path / "out")
        )
        edges_df, (query,) = job.result(), job.queries
        assert sum(progress.numInputRows for progress in query.recentProgress) == 1
        state_rows_updated.append(
            sum(
                progress.stateOperators[0].numRowsUpdated
                for progress in query.recentProgress
            )
        )
    assert_rows_equal(edges_df.select("out_field"), [(f"f{n}",) for n in range(60)])
    assert state_rows_updated == [1, 0, 1]


def test_state_is_evicted_and_late_resends_scan_only_matching_files(
    spark, tmp_path, monkeypatch
):
    scans = []
    files_holding = key_filters.files_holding
    monkeypatch.setattr(StoredTable, "rows_per_file", 20)
    monkeypatch.setattr(
        key_filters,
        "files_holding",
        lambda *args: scans.append(files_holding(*args)) or scans[-1],
    )
    first, second = (
        [make_lineage_message(n, range(2), f"e{n}") for n in range(start, start + 100)]
        for start in (0, 100)
    )
    state_metrics = []
    for index, messages in enumerate(
        [first, [*second, first[7], make_lineage_message(200, range(3), "e8")]]
    ):
        write_rows(tmp_path / f"source/{index}.parquet", "topic_messages", messages)
        job = topics.ingest_lineage_edges(
            spark, f"{tmp_path}/source", "t", f"{tmp_path}/out", memory="0 seconds"
        )
        edges_df = job.result()
        state_metrics += [
            progress.stateOperators[0] for progress in job.queries[0].recentProgress
        ]
    expected = [(f"e{n}", field) for n in range(200) for field in ("f0", "f1")] + [
        ("e8", "f2")
    ]
    assert_rows_equal(edges_df.select("event_id", "out_field"), expected)
    assert (
        sum(op.numRowsUpdated for op in state_metrics)
        == sum(op.numRowsRemoved for op in state_metrics)
        == 202
    )
    assert len(edges_df.inputFiles()) >= 20 and 1 <= sum(map(len, scans)) <= 2


def test_backlog_is_fully_consumed_across_micro_batches(spark, awkward_dir, tmp_path):
    rows = read_table_rows(awkward_dir, "topic_messages")
    for index in range(3):
        write_rows(
            tmp_path / f"source/{index}.parquet", "topic_messages", rows[index::3]
        )
    job = topics.replay_topic(
        spark,
        str(tmp_path / "source"),
        "ledger-postings",
        str(tmp_path / "out"),
        batch_size=1,
    )
    assert_rows_equal(
        job.result(), query_duckdb(awkward_dir, topics_sql.REPLAYED_MESSAGES)
    )
    assert job.table.next_load() == 3


def test_traffic_panel(spark, awkward_dir, bumpy_run):
    result = bumpy_run(
        "metric_samples", bind_sample_stream(spark, metrics.maintain_traffic_panel)
    )
    assert_rows_equal(result, query_duckdb(awkward_dir, metrics_sql.TRAFFIC_PANEL))


def test_late_samples(spark, awkward_dir, bumpy_run):
    result = bumpy_run(
        "metric_samples", bind_sample_stream(spark, metrics.account_for_late_samples)
    )
    assert_rows_equal(result, query_duckdb(awkward_dir, metrics_sql.LATE_SAMPLES))


def test_instant_vector(spark, awkward_dir, bumpy_run):
    vector_df = bumpy_run(
        "metric_samples", bind_sample_stream(spark, metrics.maintain_instant_vector)
    )
    expected = query_duckdb(awkward_dir, metrics_sql.LATEST_SAMPLES)
    assert_rows_equal(
        vector_df.withColumn("is_live", metrics.is_live(vector_df)), expected
    )


def test_active_counts(spark, awkward_dir, bumpy_run):
    result = bumpy_run(
        "metric_samples", bind_sample_stream(spark, metrics.maintain_active_counts)
    )
    assert_rows_equal(
        result,
        collect_rows(
            estimate_active_counts(read_table(spark, awkward_dir, "metric_samples"))
        ),
    )


def test_arrival_monitoring(spark, awkward_dir, bumpy_run, tmp_path):
    configs_df = read_table(spark, awkward_dir, "landing_configs")

    def start_job(source: str, output_dir: str):
        landed_files_df = stream_table(spark, source, "landed_files")
        return arrivals.watch_arrivals(
            configs_df, landed_files_df, date(2025, 3, 31), output_dir
        )

    assert_rows_equal(
        bumpy_run("landed_files", start_job),
        query_duckdb(awkward_dir, arrivals_sql.DELIVERY_COUNTS),
    )
    files = query_duckdb(awkward_dir, arrivals_sql.CLASSIFIED_FILES)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out/naming_errors")).select(
            "feed_id", "file_key"
        ),
        [
            (file["feed_id"], file["file_key"])
            for file in files
            if file["status"] == "bad_name"
        ],
    )


def test_recovers_from_crash_between_detail_and_summary_commits(
    spark, awkward_dir, tmp_path
):
    start_job = partial(
        bind_sample_stream(spark, metrics.account_for_late_samples),
        f"{awkward_dir}/metric_samples.parquet",
    )
    with stop_before_commit(after=1), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        start_job(str(tmp_path)).result()
    assert_rows_equal(
        start_job(str(tmp_path)).result(),
        query_duckdb(awkward_dir, metrics_sql.LATE_SAMPLES),
    )


def test_closed_windows_are_appended_once_and_rows_dropped_by_watermark_are_counted(
    spark, tmp_path
):
    start = datetime(2025, 3, 30, 2, 0)
    labels = {
        "metric": "kafka_server_BrokerTopicMetrics_Count",
        "name": "BytesInPerSec",
        "topic": "pay",
    }
    batches = [[(0.1, 1.0)], [(0.5, 2.0), (12, 3.0)], [(0.9, 99.0), (30, 4.0)]]
    for index, batch in enumerate(batches):
        samples = [
            (start + timedelta(minutes=minutes), value) for minutes, value in batch
        ]
        rows = [
            {**labels, "sample_id": 1, "ts": ts, "received_at": ts, "value": value}
            for ts, value in samples
        ]
        write_rows(tmp_path / f"source/{index}.parquet", "metric_samples", rows)
        job = bind_sample_stream(spark, metrics.append_closed_panels)(
            str(tmp_path / "source"), str(tmp_path / "out")
        )
        panel_df = job.result()
    assert_rows_equal(
        panel_df.select("window_start", "total"),
        [(start, 2.0), (start + timedelta(minutes=12), 3.0)],
    )
    state_metrics = [
        op
        for progress in job.queries[0].recentProgress
        for op in progress.stateOperators
    ]
    assert sum(op.numRowsDroppedByWatermark for op in state_metrics) == 1
    assert all("rocksdbPutCount" in op.customMetrics for op in state_metrics)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_processing_time_trigger_picks_up_new_files(spark, tmp_path):
    message = {"topic": "t", "partition_no": 0, "sent_at": datetime(2025, 3, 1)}
    source = tmp_path / "source"
    source.mkdir()
    job = topics.replay_topic(
        spark, str(source), "t", str(tmp_path / "out"), every="100 milliseconds"
    )
    try:
        for index in range(2):
            write_rows(
                source / "_incoming",
                "topic_messages",
                [{**message, "offset_no": n} for n in range(index + 1)],
            )
            (source / "_incoming").rename(source / f"{index}.parquet")
            job.queries[0].processAllAvailable()
            assert job.table.read().count() == index + 1
    finally:
        job.stop()


def test_kafka_records_are_converted_to_message_schema(spark):
    records_df = spark.sql(
        "SELECT binary(null) key, binary('é') value, 't' topic, 2 partition, 7L offset,"
        " timestamp'2025-03-30T02:30:00Z' timestamp"
    )
    assert_rows_equal(
        convert_kafka_records(records_df),
        [("t", 2, 7, datetime(2025, 3, 30, 2, 30), None, "é")],
    )
