"""Test that hash-based reconciliation matches a full outer join while joining only a few rows."""

from __future__ import annotations

from datetime import datetime
from random import Random

import pytest

from feedtrace.operators import reconcile
from feedtrace.operators.reconcile import diff_tables
from tests.support import assert_rows_equal

SCHEMA = "key int, `k.2` string, cells string, `a b` string"


@pytest.mark.parametrize(
    "level_bits, most_ranges", [(16, 2**20), (3, 2**20), (3, 10), (16, 10)]
)
def test_diff_matches_full_outer_join(spark, monkeypatch, level_bits, most_ranges):
    monkeypatch.setattr(reconcile, "_MOST_RANGES", most_ranges)
    rng = Random(8)
    strings = [None, "", " ", "a", "A", "null"]
    source = {
        (n, subkey): tuple(rng.choices(strings, k=2))
        for n in [None, *range(1500)]
        for subkey in (None, "")
    }
    target = {
        key: values[::-1] if rng.random() < 0.02 else values
        for key, values in source.items()
    }
    for side in (source, target):
        for key in rng.sample(list(side), 10):
            del side[key]
    expected = []
    for key in source | target:
        diff_type = (
            "source_only"
            if key not in target
            else "target_only" if key not in source else "changed"
        )
        values = zip(
            ["cells", "a b"],
            source.get(key, (None, None)),
            target.get(key, (None, None)),
        )
        expected += [
            (*key, name, diff_type, old, new)
            for name, old, new in values
            if diff_type != "changed" or old != new
        ]
    dfs = (
        spark.createDataFrame([key + values for key, values in side.items()], SCHEMA)
        for side in (source, target)
    )
    assert_rows_equal(
        diff_tables(*dfs, ["key", "k.2"], ["cells", "a b"], level_bits), expected
    )


def test_diff_joins_only_rows_in_mismatched_ranges(spark, monkeypatch):
    joined_dfs = []
    original_fn = reconcile.suspect_rows
    monkeypatch.setattr(
        reconcile,
        "suspect_rows",
        lambda *args: joined_dfs.append(original_fn(*args)) or joined_dfs[-1],
    )
    source = spark.range(200_000).selectExpr("id", "id AS value")
    target = source.selectExpr(
        "int(id) AS id", "int(CASE id WHEN 5 THEN 6 WHEN 6 THEN 5 ELSE id END) AS value"
    )
    diff_df = diff_tables(source, target, ["id"], ["value"], level_bits=8)
    assert_rows_equal(
        diff_df, [(5, "value", "changed", "5", "6"), (6, "value", "changed", "6", "5")]
    )
    assert diff_tables(source, source, ["id"], ["value"]).isEmpty()
    assert joined_dfs[0].count() <= 40 and joined_dfs[1].isEmpty()


def test_diff_detects_microsecond_and_array_null_position_changes(spark):
    schema = "id int, at timestamp_ntz, list array<int>"
    timestamp = datetime(2025, 3, 30)
    source = spark.createDataFrame(
        [(1, timestamp, []), (2, timestamp, [None, 1])], schema
    )
    target = spark.createDataFrame(
        [(1, timestamp.replace(microsecond=1), []), (2, timestamp, [1, None])], schema
    )
    diff_df = diff_tables(source, target, ["id"], ["at", "list"])
    assert_rows_equal(diff_df.select("id", "column_name"), [(1, "at"), (2, "list")])
