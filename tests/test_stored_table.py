"""Tests for incrementally loaded tables."""

from __future__ import annotations

import re
import shutil
from collections import defaultdict
from functools import partial
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from feedtrace.sinks.stored_table import StoredTable, UpsertTable, find_superseded_parts
from tests.support import Stop, assert_rows_equal, stop_before_commit

SCHEMA = "key bigint, total bigint"


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("total").alias("total"))


def get_scanned_parts(rows) -> dict[int, set[int]]:
    """Return the load IDs of the DataFrame's input files, grouped by bucket."""
    parts = defaultdict(set)
    for load_id, bucket in re.findall(
        r"load=(\d+)/period_bucket=(-?\d+)", " ".join(rows.inputFiles())
    ):
        parts[int(bucket)].add(int(load_id))
    return parts


def test_upsert_is_atomic_and_idempotent(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), StructType.fromDDL(SCHEMA), ["key"])
    assert_rows_equal(table.read(), [])
    table.upsert(spark.createDataFrame([(1, 1), (1, 2), (2, 5)], SCHEMA), add_up, 0)
    with stop_before_commit(), pytest.raises(Stop):
        table.upsert(spark.createDataFrame([(1, 100), (9, 100)], SCHEMA), add_up, 1)
    assert_rows_equal(table.read(), [(1, 3), (2, 5)])
    for _ in range(2):
        table.upsert(spark.createDataFrame([(1, 10), (3, None)], SCHEMA), add_up, 1)
    assert_rows_equal(table.read(), [(1, 13), (2, 5), (3, None)])
    assert_rows_equal(table.read_latest(), [(1, 13), (3, None)])


def test_read_scans_a_bounded_number_of_parts(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), StructType.fromDDL(SCHEMA), ["key"])
    table.max_parts = 3
    for load_id in range(5):
        table.write(
            spark.createDataFrame([(-1, load_id), (load_id, 1)], SCHEMA), load_id
        )
    assert_rows_equal(table.read(), [(-1, 4), *((load_id, 1) for load_id in range(5))])
    assert get_scanned_parts(table.read()) == {0: {3, 4}}


def test_deleting_superseded_parts_does_not_affect_reads_or_writes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(StoredTable, "max_parts", 1)
    table_dir = str(tmp_path)
    open_table = partial(
        UpsertTable, spark, table_dir, StructType.fromDDL(SCHEMA), ["key"]
    )
    batches = [
        spark.sql(f"VALUES (-1L, {load_id}L), ({load_id}L, 1L) AS batch(key, total)")
        for load_id in range(4)
    ]
    assert not list(find_superseded_parts(spark, table_dir))
    for load_id in range(3):
        open_table().write(batches[load_id], load_id)
    with stop_before_commit(), pytest.raises(Stop):
        open_table().write(batches[3], 3)

    assert not list(find_superseded_parts(spark, table_dir))
    assert list(find_superseded_parts(spark, table_dir, versions=2)) == [
        f"{table_dir}/load=0/period_bucket=0"
    ]
    superseded = sorted(find_superseded_parts(spark, table_dir, versions=1))
    assert superseded == [
        f"{table_dir}/{load}/period_bucket=0"
        for load in ("_merged/load=1", "load=0", "load=1")
    ]
    for part in superseded:
        shutil.rmtree(part)
    assert_rows_equal(open_table().read_latest(), [(-1, 2), (2, 1)])
    open_table().write(batches[3], 3)
    assert_rows_equal(
        open_table().read(), [(-1, 3), *((load_id, 1) for load_id in range(4))]
    )


def test_key_lookup_scans_only_matching_buckets(spark, tmp_path):
    table = StoredTable(
        spark,
        str(tmp_path),
        StructType.fromDDL(SCHEMA),
        ["key"],
        col("key"),
        bucket_size=10,
    )
    for load_id, keys in enumerate([[-5, 1, 1], [10, 12], [], [20, 21], [11, 12]]):
        table.insert_new(
            spark.createDataFrame([(key, 0) for key in keys], SCHEMA), load_id
        )
    expected = [(key,) for key in [-5, 1, 10, 11, 12, 20, 21]]
    assert_rows_equal(table.read().select("key"), expected)
    assert_rows_equal(spark.read.parquet(str(tmp_path)).select("key"), expected)
    matched_df = table.read_matching(
        spark.sql("VALUES (-5L), (11L), (15L) AS wanted(key)"), ["key"]
    )
    assert_rows_equal(matched_df, [(-5, 0), (11, 0)])
    assert get_scanned_parts(matched_df) == {-1: {0}, 1: {1, 4}}


def test_upsert_and_read_scans_stay_bounded_with_late_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(StoredTable, "max_parts", 3)
    open_table = partial(
        UpsertTable,
        spark,
        str(tmp_path),
        StructType.fromDDL(SCHEMA),
        ["key"],
        col("key"),
        3,
    )
    load_ids = range(993, 1005)
    for load_id in load_ids:
        batch_df = spark.sql(f"VALUES (0L, 1L), ({load_id}L, 1L) AS batch(key, total)")
        assert set(
            get_scanned_parts(open_table().read_matching(batch_df, ["key"]))
        ) <= {0, load_id // 3}
        if load_id == 996:
            with stop_before_commit(), pytest.raises(Stop):
                open_table().upsert(batch_df, add_up, load_id)
        open_table().upsert(batch_df, add_up, load_id)
    assert_rows_equal(
        open_table().read(),
        [(0, len(load_ids)), *((load_id, 1) for load_id in load_ids)],
    )
    part_counts = {
        bucket: len(loads)
        for bucket, loads in get_scanned_parts(open_table().read()).items()
    }
    assert part_counts.pop(0) <= 3 and part_counts == {331: 1, 332: 1, 333: 1, 334: 3}


def test_small_load_scans_only_files_containing_its_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(StoredTable, "rows_per_file", 2500)
    monkeypatch.setattr(StoredTable, "max_parts", 2)
    open_table = partial(
        UpsertTable,
        spark,
        str(tmp_path / "a b"),
        StructType.fromDDL(SCHEMA),
        ["key"],
        lookup=["key"],
    )
    open_table().upsert(
        spark.range(100_000).selectExpr("id AS key", "1L AS total"), add_up, 0
    )
    assert len(open_table().read().inputFiles()) >= 40
    assert (
        not open_table()
        .read_matching(spark.range(100_000, 102_000).toDF("key"), ["key"])
        .inputFiles()
    )

    updates_df = spark.sql("VALUES (7, 1L), (77777, 1L) AS few(key, total)")
    for load_id in (1, 2):
        open_table().upsert(updates_df, add_up, load_id)
    matched_df = open_table().read_matching(updates_df.drop("total"), ["key"])
    assert_rows_equal(matched_df, [(7, 3), (77_777, 3)])
    assert len(matched_df.inputFiles()) <= 2 and get_scanned_parts(matched_df) == {
        0: {2}
    }
    assert (
        open_table()
        .read_matching(spark.range(-5, 100_005).toDF("key"), ["key"])
        .count()
        == 100_000
    )

    key_ranges = (
        spark.read.parquet(str(tmp_path / "a b/_keys/load=0"))
        .select("low", "high")
        .orderBy("low")
        .collect()
    )
    assert all(
        previous.high < current.low for previous, current in pairwise(key_ranges)
    )


def test_upsert_matches_rows_written_before_lookup_was_enabled(spark, tmp_path):
    open_table = partial(
        UpsertTable, spark, str(tmp_path), StructType.fromDDL(SCHEMA), ["key"]
    )
    for load_id, lookup in enumerate([[], ["key"], ["key"]]):
        open_table(lookup=lookup).upsert(
            spark.createDataFrame([(1, 1), (load_id, 10)], SCHEMA), add_up, load_id
        )
    assert_rows_equal(open_table().read(), [(0, 10), (1, 13), (2, 10)])
