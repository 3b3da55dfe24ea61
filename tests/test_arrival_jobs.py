"""Test the file arrival checks against a real landing folder."""

from __future__ import annotations

import json
import tracemalloc
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, concat, lit, spark_partition_id

from feedtrace.functions.times import from_utc_ntz
from feedtrace.operators.arrivals import (
    arrival_delays,
    classify_files,
    feed_files,
    feed_listing,
    yesterday_check,
)
from feedtrace.plans.arrivals import (
    ArrivalError,
    release_complete_dates,
    require_complete_folder,
)
from feedtrace.sources import listings
from feedtrace.sources.listings import list_landing_folders, read_feed_configs
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_rows,
    read_json_lines,
    write_files,
)

CONFIG = {
    "file_count": 2,
    "s3_path": "bucket/in box+/",
    "naming_conventions": {
        "Loans": r"Loans_(\d{4})_(\d{8})\.txt",
        "Cards": r"Cards_(\d{4})_(\d{8})\.txt",
    },
}


def delivery_file_names(file_date: str) -> list[str]:
    return [f"Cards_9000_{file_date}.txt", f"Loans_9000_{file_date}.txt"]


def create_landing_folder(spark, folder: Path, names: list[str]):
    """Create a landing folder of empty files with the given names and return the feed config and file listing."""
    files = {f"store/bucket/in box+/{name}": "" for name in names}
    write_files(
        folder,
        {
            "feed.json": json.dumps(CONFIG, indent=2),
            "store/bucket/elsewhere.txt": "x",
            **files,
        },
    )
    configs_df = read_feed_configs(spark, str(folder / "feed.json"))
    return configs_df, list_landing_folders(configs_df, str(folder / "store"))


def test_config_preserves_naming_convention_order(spark, tmp_path):
    configs_df, _ = create_landing_folder(spark, tmp_path, [])
    assert_rows_equal(
        configs_df.drop("feed_id"),
        [("bucket", "in box+/", 2, list(CONFIG["naming_conventions"].items()))],
    )


def test_incomplete_config_raises_error(spark, tmp_path):
    write_files(tmp_path, {"feed.json": json.dumps({**CONFIG, "file_count": None})})
    with pytest.raises(PySparkException, match="has no file_count"):
        read_feed_configs(spark, str(tmp_path / "feed.json")).collect()


def test_listing_has_no_page_limit_and_includes_empty_and_hidden_files(spark, tmp_path):
    names = ["_DONE", ".partial", "old/deep.txt", *(f"file {i}" for i in range(1200))]
    listing_df = feed_listing(*create_landing_folder(spark, tmp_path, names))
    assert_rows_equal(
        listing_df.select("file_name", "size_bytes", "upload_count"),
        [(name, 0, 1) for name in names],
    )


def test_recursive_listing_runs_in_parallel_and_prunes_by_prefix(
    spark, tmp_path, monkeypatch
):
    expected_keys = [
        "in/feed.txt",
        *(f"in/feed-{month}/{day}/file" for month in range(3) for day in range(4)),
    ]
    root = write_files(
        tmp_path,
        dict.fromkeys(
            [*expected_keys, "in/other/deep/file", "in/fee", "out/feed/file"], ""
        ),
    )
    partitions_by_level = []
    original_entries = listings._entries

    def capture_folder_partitions(folders_df):
        entries_df = original_entries(folders_df)
        partitions_by_level.append(
            dict(entries_df.select("folder", spark_partition_id()).collect())
        )
        return entries_df

    monkeypatch.setattr(listings, "_entries", capture_folder_partitions)
    prefixes_df = spark.createDataFrame(
        [(root, "in/feed"), (root, "in/feed-1"), (root, "gone/")], ["root", "prefix"]
    )
    assert_rows_equal(
        listings.list_files(prefixes_df).select("file_key"),
        [(key,) for key in expected_keys],
    )
    assert [len(level) for level in partitions_by_level] == [1, 3, 12]
    assert len(set(partitions_by_level[-1].values())) > 1


def test_flat_folder_listing_is_paginated_and_metadata_lookup_is_distributed(
    spark, tmp_path, monkeypatch
):
    root = write_files(tmp_path, {f"in/{i}": "x" * (i % 3) for i in range(4000)})
    tracemalloc.start()
    assert sum(1 for _ in listings._list_folder_entries(root, "in/")) == 4000
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    partition_sizes = []
    original_with_details = listings._with_details

    def capture_partition_sizes(files_df):
        partition_sizes.extend(
            row[1]
            for row in original_with_details(files_df)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
        return original_with_details(files_df)

    monkeypatch.setattr(listings, "_with_details", capture_partition_sizes)
    listing_df = listings.list_files(
        spark.createDataFrame([(root, "in/")], ["root", "prefix"])
    )
    assert_rows_equal(
        listing_df.select("file_key", "size_bytes"),
        [(f"in/{i}", i % 3) for i in range(4000)],
    )
    assert (
        peak_bytes < 20_000
        and len(partition_sizes) == 4
        and max(partition_sizes) < 1100
    )


def test_inventory_report_matches_direct_listing(spark, tmp_path):
    configs_df, listing_df = create_landing_folder(
        spark, tmp_path, ["_DONE", "old/deep.txt", *(f"file {i}" for i in range(50))]
    )
    objects_df = listing_df.select(
        "bucket", "file_key", "size_bytes", from_utc_ntz(col("landed_at"))
    )
    objects_df = objects_df.toDF("bucket", "key", "size", "last_modified_date")
    objects_df.repartitionByRange(3, "key").write.parquet(str(tmp_path / "inventory"))
    stale_df = objects_df.selectExpr(
        "*", "stack(2, false, false, true, true) AS (is_latest, is_delete_marker)"
    )
    stale_df.withColumn("key", concat("key", lit(".old"))).write.parquet(
        str(tmp_path / "inventory"), mode="append"
    )
    inventory_df = listings.read_inventory(spark, str(tmp_path / "inventory"))
    assert_rows_equal(
        feed_listing(configs_df, inventory_df),
        collect_rows(feed_listing(configs_df, listing_df)),
    )


def test_classification_tries_all_naming_conventions(spark):
    conventions = [
        {"name": f"C{i}", "pattern": rf"C{i}_(\d{{4}})_(\d{{8}})"} for i in range(12)
    ]
    configs_df = create_df(
        spark,
        "landing_configs",
        [{"bucket": "b", "prefix": "in/", "naming_conventions": conventions}],
    )
    notifications_df = create_df(
        spark,
        "landed_files",
        [{"bucket": "b", "file_key": f"in/C{n}_9000_20250330"} for n in range(13)],
    )
    classified_df = classify_files(feed_files(configs_df, notifications_df))
    expected = [(f"C{i}", i, "9000") for i in range(12)] + [(None, None, None)]
    assert_rows_equal(
        classified_df.select("convention", "convention_no", "rec_type"), expected
    )


def test_first_matching_convention_takes_precedence_even_with_invalid_date(spark):
    patterns = [r"A_(\d{4})_(\d{8})_\d{8}", r"A_(\d{4})_\d{8}_(\d{8})"]
    conventions = [{"name": pattern, "pattern": pattern} for pattern in patterns]
    feed_config = {
        "feed_id": 1,
        "bucket": "b",
        "prefix": "in/",
        "file_count": 1,
        "naming_conventions": conventions,
    }
    configs_df = create_df(spark, "landing_configs", [feed_config])
    notifications_df = create_df(
        spark,
        "landed_files",
        [{"bucket": "b", "file_key": "in/A_9000_99999999_20250330"}],
    )
    result_df = yesterday_check(configs_df, notifications_df, date(2025, 3, 31))
    assert_rows_equal(
        result_df.select("yesterday_files", "invalid_dates", "passed"), [(0, 1, False)]
    )
    assert_rows_equal(
        arrival_delays(configs_df, notifications_df, date(2025, 3, 31)), []
    )


def test_complete_dates_are_released_oldest_first(spark, tmp_path, caplog):
    names = [
        *delivery_file_names("20250330"),
        *delivery_file_names("20250228"),
        *delivery_file_names("20250401"),
    ]
    names += ["Cards_9000_20250315.txt", "notes.txt"]
    deliveries_df = release_complete_dates(
        *create_landing_folder(spark, tmp_path, names),
        date(2025, 3, 31),
        str(tmp_path / "out"),
    )
    assert_rows_equal(
        deliveries_df.select("file_date", "status", "process_order"),
        [
            ("20250228", "complete", 1),
            ("20250315", "too_few", None),
            ("20250330", "complete", 2),
        ],
    )
    released = read_json_lines(tmp_path / "out/released")
    assert [row["file_names"] for row in released] == [
        delivery_file_names("20250228"),
        delivery_file_names("20250330"),
    ]
    errors = read_json_lines(tmp_path / "out/naming_errors")
    assert [row["error"] for row in errors] == [
        "File 'notes.txt' does not match any naming convention."
    ]
    assert "Badly named files: 1" in caplog.text


@pytest.mark.parametrize(
    ("names", "message"),
    [
        ([], "File count mismatch: Expected 2, Found 0"),
        (
            [*delivery_file_names("20250330"), "extra"],
            "File count mismatch: Expected 2, Found 3",
        ),
        (["b", "a"], "File 'a' does not match any naming convention."),
    ],
)
def test_completeness_check_raises_with_expected_message(
    spark, tmp_path, names, message
):
    configs_df, listing_df = create_landing_folder(spark, tmp_path, names)
    with pytest.raises(ArrivalError, match=message):
        require_complete_folder(configs_df, listing_df, configs_df.first().feed_id)


def test_completeness_check_ignores_dates_and_rejects_unknown_feed(spark, tmp_path):
    configs_df, listing_df = create_landing_folder(
        spark, tmp_path, ["Cards_9000_20251399.txt", "Cards_9004_20200101.txt"]
    )
    assert require_complete_folder(
        configs_df, listing_df, configs_df.first().feed_id
    ).startswith("Success")
    with pytest.raises(ArrivalError, match="no feed"):
        require_complete_folder(configs_df, listing_df, 0)
