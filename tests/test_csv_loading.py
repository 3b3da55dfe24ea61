"""Parallel CSV reads match single-task reads, and loading preserves cell values."""

from __future__ import annotations

import csv
import io
from datetime import date
from decimal import Decimal
from random import Random

import pytest

from feedtrace.functions.csv_text import split_cells
from feedtrace.operators.declared_columns import parse_declared_columns
from feedtrace.plans.staging import load_csv
from feedtrace.session import temporary_settings
from feedtrace.sources.csv_files import CSV_DIALECT, read_csv
from feedtrace.sources.csv_records import QuotingError, read_records
from tests import brute_force
from tests.support import assert_rows_equal, collect_rows, read_json_lines, write_files

SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "499",
    "spark.sql.files.openCostInBytes": "0",
}


def render_csv(rows: list[list], line_terminator: str) -> str:
    records = []
    for row in rows:
        csv.writer(buffer := io.StringIO()).writerow(row)
        records.append(buffer.getvalue().removesuffix("\r\n"))
    return line_terminator.join(records)


def test_reads_records_across_split_boundaries(spark, tmp_path):
    # The synthetic cells resemble records, and one spans several input splits.
    rng = Random(2)
    tokens = ['"', '""', ",", "\n", "\r\n", "\r", "\\", " ", "é漢", "1,2,3\n", '","']
    rows = [
        [str(n), *("".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(2))]
        for n in range(500)
    ]
    rows[77][1] = "4,5,6\n\n" * 300
    header = ["id", "two\nlines", "c"]
    files = {"a.csv": "\ufeff\r\n" + render_csv([header, *rows[:250]], "\r\n\r\n")}
    files["b.csv"] = render_csv([header, *rows[250:]], "\n")
    with temporary_settings(spark, SMALL_SPLIT_SETTINGS):
        folder = write_files(tmp_path, files)
        assert spark.read.text(folder).rdd.getNumPartitions() > 20
        result = read_records(spark, folder)
    assert result.header == header
    assert_rows_equal(
        result.records.select(split_cells(result.records["record"])),
        [(row,) for row in rows],
    )


def test_parallel_read_matches_single_task_read(spark, tmp_path):
    rows = [
        [
            n,
            n / 4,
            f'say "{n}",\n twice' if n % 3 else "",
            date(2025, 3, n % 28 + 1),
            "#\\",
        ]
        for n in range(200)
    ]
    path = (
        write_files(
            tmp_path,
            {"a.csv": render_csv([["n", "a.b", "text", "n", ""], *rows, [7]], "\n")},
        )
        + "/a.csv"
    )
    with temporary_settings(spark, SMALL_SPLIT_SETTINGS):
        parallel_df = read_csv(spark, path)
    single_task_df = spark.read.options(
        **CSV_DIALECT, multiLine=True, inferSchema=True
    ).csv(path)
    assert parallel_df.dtypes == single_task_df.dtypes
    assert_rows_equal(parallel_df, collect_rows(single_task_df))


def test_reports_unmatched_quote(spark, tmp_path, caplog):
    path = write_files(tmp_path, {"a.csv": 'a,b\n1,"x\ny"\n2,5"\n3,z\n'})
    with pytest.raises(QuotingError, match="line 4 of"):
        read_records(spark, path)
    assert_rows_equal(read_csv(spark, path), [(1, "x\ny"), (2, '5"'), (3, "z")])
    assert "line 4 of" in caplog.text and "1 in all" in caplog.text


def split_records_sequentially(
    lines: list[tuple[str, bool, bool]],
) -> list[tuple[int, str]]:
    """Return each record's starting line number and text, given (text, can_open_quote, can_close_quote) per line."""
    records, start = [], 0
    while start < len(lines):
        next_quote_index = next(
            (i for i in range(start + 1, len(lines)) if any(lines[i][1:])), None
        )
        end = (
            next_quote_index
            if lines[start][1] and next_quote_index and lines[next_quote_index][2]
            else start
        )
        records.append(
            (start + 1, "\n".join(text for text, *_ in lines[start : end + 1]))
        )
        start = end + 1
    return records


def test_parallel_read_handles_unmatched_quotes_like_sequential_read(spark, tmp_path):
    # Synthetic malformed input: each line type is (text, can_open_quote, can_close_quote).
    plain = ("1,plain", False, False)
    ambiguous = ('4,"', True, True)
    line_types = [
        plain,
        plain,
        ('2,"begun', True, False),
        ('3,ended"', False, True),
        ambiguous,
    ]
    rng = Random(5)
    files = {
        "dense.csv": rng.choices(line_types, k=900),
        "sparse.csv": [
            line_types[2],
            *[ambiguous, plain, ambiguous] * 150,
            line_types[3],
            *[plain] * 200,
            *line_types[2:4] * 50,
            ambiguous,
        ],
        "clean.csv": [ambiguous] * 200,
    }
    files = {name: [("a,b", False, False), *lines] for name, lines in files.items()}
    folder = write_files(
        tmp_path,
        {name: "\n".join(text for text, *_ in lines) for name, lines in files.items()},
    )
    with temporary_settings(spark, SMALL_SPLIT_SETTINGS):
        assert spark.read.text(folder).rdd.getNumPartitions() > 20
        records_df = read_records(spark, folder, strict=False).records
    expected = [
        (name, *record)
        for name, lines in files.items()
        for record in split_records_sequentially(lines)[1:]
    ]
    assert_rows_equal(
        records_df.selectExpr("substring_index(file, '/', -1)", "line", "record"),
        expected,
    )


def test_max_record_bytes_prevents_pairing_distant_quotes(spark, tmp_path):
    # Synthetic corruption: a truncated quoted cell and, much later, an inch mark that would close it.
    longest_record = '1,"just\nlong enough"'
    expected = [
        longest_record,
        '2,"cut',
        *(f"{n},plain" for n in range(3, 300)),
        '300,5"',
        '301,"x\ny"',
    ]
    folder = write_files(tmp_path, {"a.csv": "\n".join(["a,b", *expected])})
    with temporary_settings(spark, SMALL_SPLIT_SETTINGS):
        result = read_records(
            spark, folder, strict=False, max_record_bytes=len(longest_record)
        )
    assert_rows_equal(
        result.records.select("record"), [(record,) for record in expected]
    )


def test_load_rejects_unmatched_quotes_and_keeps_adjacent_records(spark, tmp_path):
    # Synthetic corruption: an inch mark, a record truncated mid-cell, and EOF inside a quoted cell.
    path = (
        write_files(tmp_path, {"in/a.csv": 'a,b\n1,5"\n2,"cut\n3,z\n4,"x\ny"\n5,"end'})
        + "/in/a.csv"
    )
    staging_df, rejected_df = load_csv(
        spark, path, parse_declared_columns("a int, b string"), str(tmp_path / "out")
    )
    assert_rows_equal(staging_df, [(3, "z"), (4, "x\ny")])
    expected = [
        (2, '1,5"', "bad_quoting"),
        (3, '2,"cut', "bad_quoting"),
        (7, '5,"end', "bad_quoting"),
    ]
    assert_rows_equal(rejected_df.select("line", "record", "problem"), expected)


def test_load_preserves_cell_values_and_rejects_invalid_records(spark, tmp_path):
    valid_records = ['x," a\r\n""b"" ",1,20240229,-0.50', 'x,"",002,"",1.500', "x,,,,"]
    invalid_records = {
        'x,"two\nlines",1,20250229,1': ("bad_cell", "opened", "20250229"),
        "x,a,1,00000101,1": ("bad_cell", "opened", "00000101"),
        "x,a, 1,2025-01-01,1": ("bad_cell", "id", " 1"),
        "x,a,3000000000,,1": ("bad_cell", "id", "3000000000"),
        "x,a,1,,1.005": ("bad_cell", "row.value", "1.005"),
        "x,a,1,,1,": ("wrong_cell_count", None, None),
        'x,5" pipe,1,,1': ("bad_quoting", None, None),
    }
    files = {
        "in/a.csv": "\r\n".join(
            ["unused,record,id,opened,row.value", *valid_records, *invalid_records]
        ),
        "in/empty.csv": "",
    }
    folder = write_files(tmp_path, files)
    output_dir = str(tmp_path / "out")
    columns = parse_declared_columns(
        "id int, record string, opened date, `row.value` decimal(5,2)",
        {"opened": "yyyyMMdd"},
    )
    staging_df, rejected_df = load_csv(spark, f"{folder}/in/a.csv", columns, output_dir)
    first_row = (1, ' a\r\n"b" ', date(2024, 2, 29), Decimal("-0.50"))
    assert_rows_equal(
        staging_df, [first_row, (2, "", None, Decimal("1.50")), (None,) * 4]
    )
    expected = [
        (line, text, *reason)
        for line, (text, reason) in zip([6, *range(8, 14)], invalid_records.items())
    ]
    assert_rows_equal(
        rejected_df.select("line", "record", "problem", "bad_column", "bad_cell"),
        expected,
    )

    (event,) = read_json_lines(tmp_path / "out/events")
    transformation_types = {
        target[2]: entry["transformationType"]
        for _, target, entry in brute_force.extract_document_edges(event)
    }
    assert transformation_types == {
        "id": "CAST",
        "record": "IDENTITY",
        "opened": "CAST",
        "row.value": "CAST",
    }
    assert event["inputs"][0]["name"] == f"{folder}/in/a.csv"
    assert all(
        df.isEmpty()
        for df in load_csv(spark, f"{folder}/in/empty.csv", columns, output_dir)
    )
    with pytest.raises(ValueError, match="lacks these declared columns: other"):
        load_csv(
            spark, f"{folder}/in/a.csv", parse_declared_columns("other int"), output_dir
        )
