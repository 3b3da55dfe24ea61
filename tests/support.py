"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from itertools import count
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedtrace.filesystem import HadoopPath
from feedtrace.schemas import TABLES


def create_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Create an Arrow table with the named table's schema. Columns missing from a row are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLES[table_name]))
    )


def create_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), TABLES[table_name]
    )


def write_rows(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(table_name, rows), path)


def read_table_rows(tables_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def query_duckdb(tables_dir: str, sql: str) -> list[dict]:
    with closing(duckdb.connect()) as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        cursor = connection.execute(sql)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def write_files(folder: Path, file_contents: dict[str, str]) -> str:
    for name, text in file_contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def read_json_lines(folder: Path) -> list[dict]:
    """Read JSON Lines records from a Spark output directory, in part-file order."""
    return [
        json.loads(line)
        for path in sorted(folder.glob("part-*"))
        for line in path.read_bytes().splitlines()
    ]


def _normalize_value(value: Any) -> Any:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if value != value:
        return "NaN"
    # Round floats because the last digits of a floating-point sum depend on the order of addition.
    return float(f"{value:.12g}") if isinstance(value, float) else value


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[dict | tuple]
) -> None:
    """Assert that the rows match, ignoring order. If the expected rows are dicts, column names must also match."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = list(expected)
    if expected and isinstance(expected[0], dict):
        assert table.column_names == list(expected[0])
    actual_counts = Counter(map(_normalize_value, table.to_pylist()))
    expected_counts = Counter(map(_normalize_value, expected))
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} surplus rows {extra[:3]}, {len(missing)} missing rows {missing[:3]}"
        )


@contextmanager
def selected_queries(
    request: pytest.FixtureRequest, spark: SparkSession, tables_dir: str
) -> Iterator[dict]:
    """Submit the ``query`` of each selected test in the module and yield the result futures, keyed by query.

    Query planning dominates the runtime on small tables, so running a few queries concurrently is much faster.
    """
    items = [item for item in request.session.items if item.module is request.module]
    queries = dict.fromkeys(item.callspec.params["query"] for item in items)
    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(lambda query: query(spark, tables_dir).toArrow(), query)
            for query in queries
        }
        pool.shutdown(cancel_futures=True)


class Stop(Exception):
    """Raised to simulate an interrupted job."""


@contextmanager
def stop_before_commit(after: int = 0) -> Iterator[None]:
    """Let ``after`` loads commit, then fail each later load between writing its rows and its commit marker."""
    original_touch = HadoopPath.touch
    commit_counter = count()

    def touch_or_fail(path: HadoopPath) -> None:
        if next(commit_counter) >= after:
            raise Stop
        original_touch(path)

    with patch.object(HadoopPath, "touch", touch_or_fail):
        yield
