"""Test the outputs of the account feed jobs and how the incremental load by date resumes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedtrace.plans import accounts, transfers
from feedtrace.queries import accounts_sql
from feedtrace.session import temporary_settings
from feedtrace.sources.specs import long_spec_rows
from feedtrace.sources.tables import read_table
from tests import brute_force
from tests.brute_force import OUTPUT
from tests.support import (
    Stop,
    assert_rows_equal,
    create_df,
    collect_rows,
    read_json_lines,
    query_duckdb,
    stop_before_commit,
)


@pytest.fixture
def records(spark, awkward_dir):
    return read_table(spark, awkward_dir, "account_records")


def test_routing_preserves_records_and_rerun_overwrites_all_partitions(
    spark, records, tmp_path
):
    accounts.route_feed(records, str(tmp_path))
    unrouted_df = spark.read.parquet(str(tmp_path / "staging/destination=unrouted"))
    assert_rows_equal(
        unrouted_df, collect_rows(records.filter("rec_type = 9099").distinct())
    )
    accounts.route_feed(records.filter("rec_type = 9004"), str(tmp_path))
    assert [path.name for path in tmp_path.glob("staging/*/")] == [
        "destination=Account-9004-Staging"
    ]


def test_extract_writes_each_dataset_with_lineage(spark, records, tmp_path):
    accounts.build_extract(records, str(tmp_path))
    events = {
        event["outputs"][0]["name"]: event
        for event in read_json_lines(tmp_path / "events")
    }
    intermediates = [
        f"intermediate-{rec_type}-extract" for rec_type in (9000, 9004, 9005, 9019)
    ]
    assert list(events) == [*intermediates, "output-extract"]
    assert [
        dataset["name"] for dataset in events["output-extract"]["inputs"]
    ] == intermediates
    for name, event in events.items():
        columns = spark.read.parquet(str(tmp_path / name)).columns
        input_fields = {
            (d["name"], field["name"])
            for d in event["inputs"]
            for field in d["facets"]["schema"]["fields"]
        }
        edges = list(brute_force.extract_document_edges(event))
        assert [
            field["name"] for field in event["outputs"][0]["facets"]["schema"]["fields"]
        ] == columns
        assert {target[2] for _, target, _ in edges} == set(columns)
        assert {source[1:] for source, _, _ in edges} <= input_fields
    null_key_ids = {
        row["record_id"]
        for row in collect_rows(records)
        if None in (row["acct_no"], row["branch"])
    }
    assert sorted(
        row["record_id"] for row in read_json_lines(tmp_path / "unkeyed_records")
    ) == sorted(null_key_ids)


def test_intermediates_join_without_shuffle_and_rerun_overwrites_them(
    spark, records, tmp_path, monkeypatch
):
    plans, original_write = [], accounts.write_parquet

    def capture_plan(df, folder):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df, folder)

    monkeypatch.setattr(accounts, "write_parquet", capture_plan)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        counts = [
            accounts.build_extract(records, str(tmp_path / "a b")).count()
            for _ in range(2)
        ]
    assert plans[0].count("SortMergeJoin") == 3 and "Exchange" not in plans[0]
    assert counts[0] == counts[1] and not spark.catalog.listTables()
    assert len([*tmp_path.glob("a b/intermediate-9000-extract/part-*")]) <= 4


def test_upsert_scans_feed_twice_regardless_of_date_count(spark, records, tmp_path):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    current_df = accounts.upsert_accounts(
        records.mapInArrow(count_rows, records.schema), str(tmp_path)
    )
    assert (
        current_df.agg(F.max("dates_applied")).first()[0] > 2
        and rows_scanned.value == 2 * records.count()
    )


def test_spec_intermediates_contain_only_their_own_columns_and_lineage(
    spark, records, tmp_path
):
    body = "Column Name,Rec_type,Mapping,Join Condition\n"
    body += 'KEY,9019,Key,"code, file_date"\nvalue,9019,Direct Mapping,\ncity,9004,Direct Mapping,\nunresolved,9004,,\n'
    spec_files_df = create_df(
        spark,
        "spec_files",
        [{"namespace": "n", "dataset": OUTPUT, "layout": "long", "body": body}],
    )
    mapped_df = transfers.apply_spec(
        records, long_spec_rows(spec_files_df), "n", str(tmp_path)
    )
    assert mapped_df.columns == ["dataset", "city", "value", "KEY"]
    assert mapped_df.count() == records.filter("rec_type IN (9004, 9019)").count()
    amounts_df = spark.read.parquet(str(tmp_path / "intermediate-9019-extract"))
    assert amounts_df.dtypes == [("KEY", "string"), ("value", "decimal(18,2)")]
    edges = [
        edge
        for event in read_json_lines(tmp_path / "events")
        for edge in brute_force.extract_document_edges(event)
    ]
    assert [
        (*target[1:], source[2], entry["transformationType"])
        for source, target, entry in edges
    ] == [
        ("intermediate-9019-extract", "KEY", "code", "COMPOSITE_KEY"),
        ("intermediate-9019-extract", "KEY", "file_date", "COMPOSITE_KEY"),
        ("intermediate-9019-extract", "value", "value", "IDENTITY"),
        ("intermediate-9004-extract", "city", "city", "IDENTITY"),
    ]


def test_interrupted_load_resumes_and_rerun_is_idempotent(
    records, awkward_dir, tmp_path
):
    with stop_before_commit(after=2), pytest.raises(Stop):
        accounts.upsert_accounts(records, str(tmp_path))
    committed_df = accounts.upsert_accounts(records.limit(0), str(tmp_path))
    assert str(committed_df.agg(F.max("last_date")).first()[0]) == "2025-03-02"
    expected = query_duckdb(awkward_dir, accounts_sql.CURRENT_ACCOUNTS)
    assert_rows_equal(
        accounts.upsert_accounts(records, str(tmp_path), dates_per_load=7), expected
    )
    assert_rows_equal(accounts.upsert_accounts(records, str(tmp_path)), expected)
    assert read_json_lines(tmp_path / "incomplete_dates") == [
        {"file_date": "2025-03-03", "missing_types": [9004]}
    ]


def test_late_arriving_data_does_not_overwrite_newer_dates(
    records, awkward_dir, tmp_path
):
    accounts.upsert_accounts(
        records.filter("not (file_date <=> date'2025-03-02' and rec_type = 9019)"),
        str(tmp_path),
    )
    assert_rows_equal(
        accounts.upsert_accounts(records, str(tmp_path)),
        query_duckdb(awkward_dir, accounts_sql.CURRENT_ACCOUNTS),
    )
