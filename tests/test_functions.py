"""Tests comparing column expressions with the standard library. The malformed CSV and JSON inputs are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, transform
from pyspark.sql.pandas.types import from_arrow_schema

from feedtrace.functions import (
    arrays,
    csv_text,
    data_types,
    json_text,
    stages,
    text,
    times,
)
from tests import brute_force
from tests.support import collect_rows


@pytest.fixture
def evaluate(spark):
    def apply(function, values):
        table = pa.table({"value": values})
        df = spark.createDataFrame(
            table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
        )
        return [
            row["result"]
            for row in collect_rows(df.select(function(col("value")).alias("result")))
        ]

    return apply


def parse_csv(body):
    return transform(csv_text.split_records(body), csv_text.split_cells)


def test_csv_parsing_matches_standard_library(evaluate):
    bodies = [
        None,
        "",
        "\ufeff",
        "\r\n\n",
        " \n",
        '\ufeff"a,b",c\r\n\r\n1,"x\r\ny"\r\n',
        'a\n""\n,\n',
        'a\\,"b\\"\n"say ""hi""",""""',
        '5" disk,"x"\nnext,3" tape',
        "\n\na,,a,\n1",
    ]
    expected = [brute_force.parse_csv(body) for body in bodies]
    assert evaluate(parse_csv, bodies) == expected
    assert [bool(result) for result in evaluate(csv_text.has_header, bodies)] == [
        bool(rows) for rows in expected
    ]


def test_random_cells_round_trip_through_csv(evaluate):
    rng = Random(3)
    alphabet = ',"\r\n\\ aé😀\ufeff'
    rows = [
        [
            "".join(rng.choices(alphabet, k=rng.randrange(5)))
            for _ in range(rng.randint(1, 4))
        ]
        for _ in range(3000)
    ]
    lines = evaluate(csv_text.join_cells, rows)
    assert evaluate(parse_csv, lines) == [[row] for row in rows]
    assert (
        evaluate(parse_csv, ["\r\n".join(lines)])
        == [rows]
        == [brute_force.parse_csv("\n".join(lines))]
    )


def test_parses_long_cells_and_wide_rows_without_truncation(evaluate):
    long_cell = 'a"\n,' * 200_000
    wide_row = ["x,y"] * 50_000
    body = (
        '"'
        + long_cell.replace('"', '""')
        + '"\n'
        + ",".join(f'"{cell}"' for cell in wide_row)
    )
    assert evaluate(parse_csv, [body]) == [[[long_cell], wide_row]]


def test_duplicate_header_resolves_to_last_column(evaluate):
    assert evaluate(
        lambda header: csv_text.last_index(header, "a"), [["a", "b", "a", "c"], ["A"]]
    ) == [2, None]


def test_is_json_object_accepts_only_well_formed_objects(evaluate):
    rng = Random(5)
    original = json.dumps({"a": [1, {"b": None}, "x}"], "c": {"d": True, "e": -1.5e3}})

    def mutate():
        offset = rng.randrange(len(original) + 1)
        return (
            original[:offset]
            + rng.choice([*"{}[],:\"' x0\n", ""])
            + original[offset + rng.choice([0, 1, 99]) :]
        )

    inputs = [
        None,
        "",
        "{}",
        " {}\n",
        "[]",
        "null",
        '{"a": NaN}',
        *(mutate() for _ in range(3000)),
    ]
    assert evaluate(json_text.is_json_object, inputs) == [
        brute_force.parse_json_object(item) is not None for item in inputs
    ]


def test_is_json_object_rejects_injection_into_validation_wrapper(evaluate):
    sample = '{"metric":"m","ts":1,"value":1}'
    suffixes = [
        '],"x":[1',
        '],"items":[{}',
        '],"closed":true}',
        "]",
        "] [{}",
        ",{}",
        ',{"closed":true}]',
        ',{"x":[1',
    ]
    assert not any(
        evaluate(
            json_text.is_json_object,
            [sample + suffix for suffix in suffixes] + ['""', "1", "[{}]"],
        )
    )


def test_last_per_key_drops_null_keys_and_earlier_duplicates(evaluate):
    items = [
        {"key": "b", "n": 1},
        {"key": None, "n": 2},
        None,
        {"key": "a", "n": 3},
        {"key": "b", "n": 0},
    ]
    deduplicated, empty_result, null_result = evaluate(
        lambda value: arrays.last_per_key(value, "key"), [items, [], None]
    )
    assert sorted(item["n"] for item in deduplicated) == [0, 3]
    assert (empty_result, null_result) == ([], None)


def test_strip_trims_only_unicode_whitespace(evaluate):
    assert evaluate(text.strip, ["\t\xa0 a b\u3000\n", "\u200ba", "\u2003"]) == [
        "a b",
        "\u200ba",
        "",
    ]


def test_is_full_match_rejects_partial_matches(evaluate):
    names = ["ab", "b", "ab\n", "xab", "abx"]
    assert evaluate(lambda name: text.is_full_match(name, "ab|b"), names) == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_parses_stage_and_record_type_from_dataset_name(evaluate):
    names = [
        "Account-9004-Staging",
        "9005-transpose",
        "intermediate--7-extract",
        "output-extract",
        "other",
    ]
    assert evaluate(stages.stage_of, names) == [
        "staging",
        "transpose",
        "intermediate",
        "output",
        None,
    ]
    assert evaluate(stages.record_type_of, names) == ["9004", "9005", "-7", None, None]


def test_type_family_returns_first_family_with_matching_keyword(evaluate):
    types = [
        "NVARCHAR2(3)",
        "NCHAR",
        "DATETIME",
        "FLOATING POINT",
        "NUMERIC",
        "DOUBLE",
        "BLOB",
    ]
    assert evaluate(data_types.type_family, types) == [
        "VARCHAR",
        "CHAR",
        "DATE",
        "INT",
        "DECIMAL",
        "FLOAT",
        None,
    ]


def test_cells_are_compared_as_exact_numbers(evaluate):
    matching = ["11", " 10.5 ", "1.1e1", "10.00000000000000000001", "1e999"]
    non_matching = [
        "10",
        "1e1",
        "9.99999999999999999999",
        "-20",
        "11d",
        "NaN",
        "Infinity",
        "\t11",
        "",
        None,
    ]
    results = evaluate(
        lambda cell: data_types.is_number_above(cell, 10), matching + non_matching
    )
    assert results == [True] * len(matching) + [False] * len(non_matching)


@pytest.mark.parametrize("threshold", [10, 25, 0, -10])
def test_threshold_comparison_supports_arbitrary_precision(evaluate, threshold):
    suffixes = [
        "",
        ".",
        "." + "0" * 40,
        "." + "0" * 40 + "1",
        "." + "9" * 400,
        "0" * 50 + "1e-51",
        "e-999",
    ]
    cells = [
        f"{sign}{integer_part}{suffix}"
        for sign in ("", "+0", "-")
        for integer_part in (0, 9, 10, 24, 25)
        for suffix in suffixes
    ]
    results = evaluate(lambda cell: data_types.is_number_above(cell, threshold), cells)
    assert results == [Decimal(cell) > threshold for cell in cells]


def test_timestamp_conversions_are_exact_in_session_timezone_dst_gap(evaluate):
    timestamps = [datetime(2025, 3, 30, 2, 30), datetime(2025, 3, 30, 2, 0, 0, 120_000)]
    timestamps.append(datetime(1969, 12, 31, 23, 59, 58, 1))
    iso_strings = [
        timestamp.isoformat(timespec="microseconds") + "Z" for timestamp in timestamps
    ]
    epoch_micros = [
        (timestamp - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        for timestamp in timestamps
    ]
    assert evaluate(times.iso_instant, timestamps) == iso_strings
    assert evaluate(times.parse_iso_instant, iso_strings) == timestamps
    assert evaluate(times.epoch_micros, timestamps) == epoch_micros
    assert evaluate(times.from_epoch_micros, epoch_micros) == timestamps
    assert evaluate(lambda micros: times.floor_div(micros, 7), epoch_micros) == [
        micros // 7 for micros in epoch_micros
    ]
    aware_timestamp = datetime(2025, 3, 30, 4, 30, tzinfo=timezone(timedelta(hours=2)))
    assert evaluate(lambda _: times.utc_literal(aware_timestamp), [0]) == timestamps[:1]


def test_parse_compact_date_accepts_only_valid_dates(evaluate):
    date_strings = [
        "20240229",
        "00010101",
        "15821010",
        "20230229",
        "20251399",
        "00000101",
    ]
    expected = [date(2024, 2, 29), date(1, 1, 1), date(1582, 10, 10), None, None, None]
    assert evaluate(times.parse_compact_date, date_strings) == expected
