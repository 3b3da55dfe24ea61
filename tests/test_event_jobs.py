"""Tests for exporting, loading and cataloguing lineage events."""

from __future__ import annotations

import json
from datetime import datetime
from functools import partial

import pytest
from pyspark.sql.functions import hour

from feedtrace.operators.event_log import explode_column_edges
from feedtrace.operators.events import serialize_events
from feedtrace.plans import data_lineage, event_log, spec_lineage
from feedtrace.queries import events_sql, specs
from feedtrace.queries.events import lineage_bundle_round_trip
from feedtrace.sinks.files import write_events
from feedtrace.sources.events import read_bundle_files, read_events
from feedtrace.sources.tables import read_table
from tests import brute_force
from tests.support import (
    Stop,
    assert_rows_equal,
    create_df,
    collect_rows,
    read_json_lines,
    query_duckdb,
    stop_before_commit,
    read_table_rows,
    write_files,
)


def strip_nulls_and_metadata(value):
    """Recursively remove null fields and facet metadata from a JSON value."""
    if isinstance(value, dict):
        filtered = {
            key: item
            for key, item in value.items()
            if key not in ("_producer", "_schemaURL")
        }
        return {
            key: strip_nulls_and_metadata(item)
            for key, item in filtered.items()
            if item is not None
        }
    return (
        [strip_nulls_and_metadata(item) for item in value]
        if isinstance(value, list)
        else value
    )


def test_exported_events_match_interchange_format(spark, tables_dir, tmp_path):
    expected = {
        row["event_id"]: brute_force.build_event_document(row)
        for row in read_table_rows(tables_dir, "lineage_events")
    }
    exported_df = event_log.export_events(
        read_table(spark, tables_dir, "lineage_events"), str(tmp_path)
    )
    assert_rows_equal(
        exported_df.drop("event_json"),
        [(event_id, event["eventTime"]) for event_id, event in expected.items()],
    )
    for row in collect_rows(exported_df):
        assert strip_nulls_and_metadata(
            json.loads(row["event_json"])
        ) == strip_nulls_and_metadata(expected[row["event_id"]])
    assert len(read_json_lines(tmp_path / "events")) == len(expected)


def test_events_round_trip_unchanged(spark, awkward_dir, tmp_path):
    written_df = write_events(
        read_table(spark, awkward_dir, "lineage_events"), str(tmp_path / "first")
    )
    assert_rows_equal(
        write_events(written_df, str(tmp_path / "second")), collect_rows(written_df)
    )


def test_serialization_preserves_raw_json_even_without_event_id(spark, tmp_path):
    lines = [
        '{"id": "a", "run": {"facets": {"custom": 1}}}',
        '{"job": {"name": "x"}}',
        '{"job": {"name": "y"}}',
    ]
    folder = write_files(tmp_path, {"events.json": "\n".join(lines * 2)})
    assert_rows_equal(
        serialize_events(read_events(spark, folder)).select("event_json"),
        [(line,) for line in lines],
    )


def test_bundle_load_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    bundles_df = read_table(spark, awkward_dir, "event_bundles")
    event_log.load_bundles(bundles_df.filter("bundle_id >= 30"), str(tmp_path))
    with stop_before_commit(), pytest.raises(Stop):
        event_log.load_bundles(bundles_df, str(tmp_path))
    event_log.load_bundles(
        bundles_df.filter("bundle_id between 15 and 40"), str(tmp_path)
    )
    event_log.load_bundles(bundles_df, str(tmp_path))
    events_df = event_log.load_bundles(bundles_df, str(tmp_path))
    assert_rows_equal(
        events_df.drop("saved_at", "inputs", "outputs"),
        brute_force.load_event_bundles(awkward_dir),
    )

    bodies = [
        brute_force.parse_json_object(bundle["body"])
        for bundle in read_table_rows(awkward_dir, "event_bundles")
    ]
    valid_count = sum(
        event[-1] for event in brute_force.load_event_bundles(awkward_dir)
    )
    rejection_reasons = [
        row["problem"]
        for folder in tmp_path.glob("rejected/*")
        for row in read_json_lines(folder)
    ]
    assert rejection_reasons.count("unreadable_bundle") == bodies.count(None)
    assert (
        len(rejection_reasons) - bodies.count(None)
        == sum(len(body or {}) for body in bodies) - valid_count
    )


def test_published_events_round_trip_through_bundles(spark, tables_dir):
    expected = [
        (namespace, job, output, sorted(inputs), fields, [])
        for namespace, job, _, output, inputs, fields in brute_force.json_schema_lineage(
            tables_dir
        )
    ]
    for row in collect_rows(specs.spec_lineage_events(spark, tables_dir)):
        event = json.loads(row["event_json"])
        fields = [
            field.get("name")
            for field in event["outputs"][0]["facets"]["schema"]["fields"]
        ]
        edges = [
            (target[2], *source[1:], entry["transformationType"])
            for source, target, entry in brute_force.extract_document_edges(event)
        ]
        names = row["namespace"], row["job_name"], row["output_dataset"]
        expected.append((*names, row["input_datasets"], fields, sorted(edges)))
    assert_rows_equal(
        lineage_bundle_round_trip(spark, tables_dir).drop("label"), expected
    )


def test_output_event_takes_precedence_on_label_collision(spark, tmp_path):
    body = json.dumps({key: {"columns": []} for key in ["Final Output", 'a "key"', ""]})
    docs_df = create_df(
        spark,
        "schema_docs",
        [{"doc_id": n, "namespace": f"n{n}", "slot": 1, "body": body} for n in (1, 2)],
    )
    files_df = create_df(
        spark,
        "data_files",
        [{"file_id": 1, "namespace": "n1", "dataset": "output-extract", "body": "A"}],
    )
    published_df = data_lineage.publish_document_lineage(
        docs_df, files_df, str(tmp_path)
    )
    data_lineage.bundle_document_lineage(published_df, str(tmp_path))
    loaded_df = event_log.load_bundles(
        read_bundle_files(spark, f"{tmp_path}/bundles"), f"{tmp_path}/loaded"
    )
    expected = [
        (namespace, key, f"Extract-{key}")
        for namespace in ("n1", "n2")
        for key in ('a "key"', "")
    ]
    expected += [
        ("n1", "Final Output", "Transform-to-Output"),
        ("n2", "Final Output", "Extract-Final Output"),
    ]
    assert_rows_equal(loaded_df.select("job_namespace", "label", "job_name"), expected)


def test_bundle_load_preserves_column_edges_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    published_df = spec_lineage.publish_lineage(
        read_table(spark, awkward_dir, "spec_files"), str(tmp_path)
    )
    spec_lineage.bundle_lineage(published_df, str(tmp_path))
    manual_event = {
        "id": "x",
        "eventType": "START",
        "eventTime": "2025-03-30T02:30:00Z",
    }
    manual_event["job"] = {"namespace": "n", "name": "j"}
    write_files(
        tmp_path, {"bundles/by-hand.json": json.dumps({"only": manual_event}, indent=2)}
    )
    for _ in range(2):
        loaded_df = event_log.load_bundles(
            read_bundle_files(spark, f"{tmp_path}/bundles"), f"{tmp_path}/loaded"
        )
    assert_rows_equal(
        loaded_df.groupBy("copies").count(), [(1, published_df.count() + 1)]
    )
    assert_rows_equal(
        explode_column_edges(loaded_df),
        collect_rows(explode_column_edges(published_df)),
    )


def test_run_history_uses_latest_terminal_event(spark, tmp_path):
    steps = [
        ("a", "START", 1500),
        ("a", "COMPLETE", 0),
        ("a", "FAIL", 0),
        ("b", "START", 1500),
        ("c", "complete", 9),
    ]
    make_timestamp = partial(datetime, 2025, 3, 30, 2, 0, 0)
    rows = [
        {
            "event_id": f"e{index}",
            "run_id": run_id,
            "event_type": event_type,
            "event_time": make_timestamp(micros),
        }
        for index, (run_id, event_type, micros) in enumerate(
            [*steps, (None, "ABORT", 9999)]
        )
    ]
    events_df = create_df(
        spark,
        "lineage_events",
        [{**row, "job_namespace": "n", "job_name": "j"} for row in rows * 2],
    )
    assert_rows_equal(
        event_log.save_run_history(events_df, str(tmp_path)).drop(
            "job_namespace", "job_name"
        ),
        [
            ("a", "FAIL", make_timestamp(1500), make_timestamp(0), -2, 3, False),
            ("b", "RUNNING", make_timestamp(1500), None, None, 1, True),
            ("c", "UNKNOWN", None, None, None, 1, False),
        ],
    )


def test_catalog_upsert_is_order_independent_and_recovers_from_failure(
    spark, awkward_dir, tmp_path
):
    events_df = read_table(spark, awkward_dir, "lineage_events")
    is_recent = hour("event_time") > 2
    committed_rows = collect_rows(
        event_log.upsert_catalog(events_df.filter(is_recent), str(tmp_path))
    )
    with stop_before_commit(), pytest.raises(Stop):
        event_log.upsert_catalog(events_df, str(tmp_path))
    assert_rows_equal(
        event_log.upsert_catalog(events_df.limit(0), str(tmp_path)), committed_rows
    )
    event_log.upsert_catalog(events_df.filter(~is_recent), str(tmp_path))
    catalog_df = event_log.upsert_catalog(
        events_df.filter("event_id < 'e3'"), str(tmp_path)
    )
    assert_rows_equal(catalog_df, query_duckdb(awkward_dir, events_sql.DATASET_CATALOG))
