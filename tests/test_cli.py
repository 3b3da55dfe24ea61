"""Test the CLI end to end, from input files on disk to saved results."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest

from feedtrace.cli import main
from tests.support import assert_rows_equal, read_json_lines, write_files, write_rows

INPUTS = {
    "long/team/Account-9000-Staging.csv": "Column Name,Data Type\nACCT,int\n",
    "long/team/output-extract.csv": "Column Name,Rec_type,Mapping\nACCT,9000,Direct Mapping\n",
    "wide/team/Account-9000-Staging.csv": "ACCT\nint\n",
    "wide/team/output-extract.csv": "ACCT\n9000\nint\n",
    "data/team/Account-9000-Staging.csv": "ACCT,value\n1,20\n2,5\n",
    "data/team/output-extract.csv": "ACCT,value\n1,2.5\n",
    "nested.json": json.dumps(
        {"base": {"columns": [{"name": "ACCT", "type": "int"}]}}, indent=2
    ),
    "bare.json": json.dumps({"extra": [{"name": "TIER", "type": "char"}]}),
    "feed.json": json.dumps(
        {
            "file_count": 1,
            "s3_path": "b/in/",
            "naming_conventions": {"F": r"F_(\d{4})_(\d{8})"},
        }
    ),
    "store/b/in/F_9000_20250330": "",
    "extract.csv": "id,opened\n1,20250330\n2,never\n",
}


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    input_dir = write_files(tmp_path / "in", INPUTS)
    return lambda command: main(
        command.format(
            inputs=input_dir, tables=awkward_dir, out=tmp_path / "out"
        ).split()
    )


@pytest.mark.parametrize(
    ("line", "saved", "count"),
    [
        ("publish-lineage --specs {inputs}/long", "events", 3),
        ("publish-wide-lineage --specs {inputs}/wide", "columns/events", 3),
        ("publish-inferred-lineage --files {inputs}/data", "bundles", 1),
        (
            "publish-documents --namespace team --target-csv {inputs}/data/team/output-extract.csv"
            " --documents {inputs}/nested.json {inputs}/nested.json {inputs}/bare.json",
            "events",
            3,
        ),
        ("flatten-documents --documents {inputs}/nested.json", "final", 1),
        (
            "transfer-columns --source-csv {inputs}/data/team/Account-9000-Staging.csv"
            " --target-csv {inputs}/data/team/output-extract.csv",
            "events",
            1,
        ),
        (
            "check-arrivals --config {inputs}/feed.json --store {inputs}/store --today 2025-03-30",
            "released",
            1,
        ),
        (
            "check-arrivals --config {inputs}/feed.json --store {inputs}/store --today 2025-03-29",
            "released",
            0,
        ),
        ("build-extract --records {tables}/account_records.parquet", "events", 5),
        (
            "upsert-accounts --records {tables}/account_records.parquet",
            "incomplete_dates",
            1,
        ),
    ],
)
def test_jobs_write_json_output(run, tmp_path, line, saved, count):
    run(line + " --output {out}")
    assert (tmp_path / "out" / saved / "_SUCCESS").exists()
    assert len(read_json_lines(tmp_path / "out" / saved)) == count


@pytest.mark.parametrize(
    ("line", "table"),
    [
        ("query --name file_preview --tables {tables}", "file_preview"),
        (
            "map-staging --specs {inputs}/long --namespace team --rec-type 9000"
            " --source-csv {inputs}/data/team/Account-9000-Staging.csv",
            "intermediate-9000-extract",
        ),
        ("transfer-pairs --files {inputs}/data", "pairs"),
        (
            "replay-topic --source {tables}/topic_messages.parquet --topic ledger-postings",
            "messages",
        ),
        ("traffic-panel --samples {tables}/metric_samples.parquet", "panel"),
    ],
)
def test_jobs_populate_output_tables(spark, run, tmp_path, line, table):
    run(line + " --output {out}")
    assert not spark.read.parquet(str(tmp_path / "out" / table)).isEmpty()


def test_published_events_are_upserted_into_catalog(spark, run, tmp_path):
    run("publish-lineage --specs {inputs}/long --output {out}/lineage")
    run("upsert-catalog --events {out}/lineage/events --output {out}/current")
    assert spark.read.parquet(str(tmp_path / "out/current/catalog")).count() == 3


def test_saved_bundle_can_be_loaded(spark, run, tmp_path):
    run("publish-inferred-lineage --files {inputs}/data --output {out}/inferred")
    run("load-bundles --bundles {out}/inferred/bundles --output {out}/loaded")
    labels_df = spark.read.parquet(str(tmp_path / "out/loaded/events")).select("label")
    assert_rows_equal(labels_df, [("input_lineage",), ("output_lineage",)])


def test_gate_arrivals_prints_success_or_exits_with_error(run, tmp_path, capsys):
    command = "gate-arrivals --config {inputs}/feed.json --store {inputs}/store"
    run(command)
    assert "Success" in capsys.readouterr().out
    write_files(tmp_path / "in", {"store/b/in/stray": ""})
    with pytest.raises(SystemExit, match="Expected 1, Found 2"):
        run(command)


def test_list_superseded_prints_nothing_without_committed_load(spark, tmp_path, capsys):
    (tmp_path / "load=0/period_bucket=0").mkdir(parents=True)
    main(["list-superseded", "--table", str(tmp_path)])
    assert capsys.readouterr().out == ""


def test_rejects_output_path_overlapping_input(run):
    with pytest.raises(ValueError, match="overlaps"):
        run("flatten-documents --documents {inputs}/nested.json --output {inputs}")


def test_loads_csv_extract_and_compares_with_original(spark, run, tmp_path):
    load_args = [
        "--source-csv",
        f"{tmp_path}/in/extract.csv",
        "--namespace",
        "n",
        "--output",
        f"{tmp_path}/in/loaded",
    ]
    main(
        [
            "load-csv",
            *load_args,
            "--schema",
            "id int, opened date",
            "--date-formats",
            "opened=yyyyMMdd",
        ]
    )
    spark.createDataFrame(
        [(1, date(2025, 3, 31))], "id int, opened date"
    ).write.parquet(f"{tmp_path}/in/original")
    run(
        "compare-tables --original {inputs}/original --copy {inputs}/loaded/staging --keys id --output {out}"
    )
    differences_df = spark.read.parquet(f"{tmp_path}/out/differences")
    assert_rows_equal(
        differences_df, [(1, "opened", "changed", "2025-03-31", "2025-03-30")]
    )


def test_watch_deliveries_reports_status_until_cutoff(spark, run, tmp_path):
    notification = {
        "bucket": "b",
        "file_key": "in/F_9000_20250330",
        "landed_at": datetime(2025, 3, 29),
    }
    write_rows(tmp_path / "in/notices/0.parquet", "landed_files", [notification])
    period_args = "--first-due 2025-03-30 --hours 6 --until 2025-04-01"
    run(
        f"watch-deliveries {period_args} --config {{inputs}}/feed.json --notices {{inputs}}/notices --output {{out}}"
    )
    reports_df = spark.read.parquet(f"{tmp_path}/out/reports").select(
        "file_date", "status"
    )
    assert_rows_equal(reports_df, [("20250330", "complete"), ("20250331", "overdue")])
