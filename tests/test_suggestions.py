"""Test name suggestions against a brute-force reference and type suggestions against a baseline on held-out columns."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest

from feedtrace.operators.near_misses import find_nearest_names
from feedtrace.plans.type_suggestions import suggest_types
from feedtrace.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_rows,
    read_json_lines,
    read_table_rows,
)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_char != right_char),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("bucket_size", [0, 128])
def test_finds_all_names_within_two_edits_regardless_of_bucket_size(spark, bucket_size):
    rng = Random(11)

    def apply_random_edits(name: str) -> str:
        for _ in range(rng.choice([1, 2, 2, 2, 3])):
            index = rng.randint(0, len(name))
            name = (
                name[:index]
                + rng.choice(["", "A", "Z", "😀"])
                + name[index + rng.randint(0, 1) :]
            )
        return name

    candidates = [
        (scope, "".join(rng.choices("ABCDEF区", k=rng.randrange(24))))
        for scope in range(6000)
    ]
    typos = [(scope, apply_random_edits(name)) for scope, name in candidates]
    pairs = [
        (scope, name, source, edit_distance(name, source))
        for (scope, name), (_, source) in zip(typos, candidates)
    ]
    rows = [(*name, False) for name in typos] + [(*name, True) for name in candidates]
    names_df = spark.createDataFrame(
        rows, "scope int, column_name string, is_offered boolean"
    )
    assert_rows_equal(
        find_nearest_names(names_df, ["scope"], bucket_size),
        [pair for pair in pairs if pair[-1] <= 2],
    )


def get_type_family(data_type: str | None) -> str | None:
    keywords = [
        "VARCHAR",
        "CHAR",
        "TIMESTAMP",
        "DATE",
        "INT",
        "DECIMAL",
        "NUMERIC",
        "FLOAT",
        "DOUBLE",
    ]
    keyword = next(
        (keyword for keyword in keywords if keyword in (data_type or "").upper()),
        "OTHER",
    )
    return (
        {"NUMERIC": "DECIMAL", "DOUBLE": "FLOAT"}.get(keyword, keyword)
        if (data_type or "").strip()
        else None
    )


def test_type_suggestions_are_at_least_as_accurate_as_suffix_baseline(
    spark, data_dir, tmp_path
):
    tables_dir = str(data_dir / "sf0.01")
    columns = {
        (
            row["namespace"],
            row["dataset"],
            row["ordinal"],
            row["column_name"],
            get_type_family(row["data_type"]),
        )
        for row in read_table_rows(tables_dir, "spec_rows")
        if row["column_name"]
    }
    training_columns = {column for column in columns if column[4] and column[2] % 5}
    counts_by_suffix = defaultdict(Counter)
    overall_counts = Counter()
    for *_, name, family in training_columns:
        counts_by_suffix[name.split("_")[-1]][family] += 1
        overall_counts[family] += 1

    def predict_baseline(name: str) -> str:
        counts = counts_by_suffix.get(name.split("_")[-1], overall_counts)
        return min(counts, key=lambda family: (-counts[family], family))

    suggestions_df = suggest_types(
        read_table(spark, tables_dir, "spec_rows"), str(tmp_path)
    )
    assert_rows_equal(
        suggestions_df.drop("predicted_family"), columns - training_columns
    )
    rows = collect_rows(suggestions_df)
    held_out = [row for row in rows if row["declared_family"]]
    num_correct = sum(
        row["predicted_family"] == row["declared_family"] for row in held_out
    )
    assert len(held_out) >= 500
    assert num_correct >= sum(
        predict_baseline(row["column_name"]) == row["declared_family"]
        for row in held_out
    )
    assert {row["predicted_family"] for row in rows} <= set(overall_counts)
    assert len({(row["column_name"], row["predicted_family"]) for row in rows}) == len(
        {r["column_name"] for r in rows}
    )
    assert read_json_lines(tmp_path / "accuracy") == [
        {
            "held_out": len(held_out),
            "accuracy": pytest.approx(num_correct / len(held_out)),
        }
    ]


def create_spec_df(spark, columns: list[tuple]):
    names = ["ordinal", "column_name", "data_type"]
    return create_df(
        spark,
        "spec_rows",
        [
            {"namespace": "n", "dataset": "d", **dict(zip(names, row))}
            for row in columns
        ],
    )


def test_held_out_columns_are_excluded_from_training(spark, tmp_path):
    columns = [
        (1, "OPEN_DT", "date"),
        (2, "A_CD", "char"),
        (3, "B_CD", "char"),
        (4, "close dt 2", " "),
    ]
    columns += [(5, "X_IMG", "blob"), (10, "X_IMG", "blob"), (15, "X_IMG", "blob")]
    suggestions_df = suggest_types(create_spec_df(spark, columns), str(tmp_path))
    expected = [(4, "DATE"), (5, "CHAR"), (10, "CHAR"), (15, "CHAR")]
    assert_rows_equal(suggestions_df.select("ordinal", "predicted_family"), expected)


def test_predictions_are_null_without_training_columns(spark, tmp_path):
    suggestions_df = suggest_types(
        create_spec_df(spark, [(1, "A", None), (5, "B", "int")]), str(tmp_path)
    )
    assert_rows_equal(
        suggestions_df.select("ordinal", "predicted_family"), [(1, None), (5, None)]
    )
