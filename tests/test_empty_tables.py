"""Every query handles empty input tables."""

from __future__ import annotations

import pytest

from feedtrace.queries.catalog import QUERIES
from feedtrace.schemas import TABLES
from tests.support import selected_queries, write_rows

# These queries report on columns, so they return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {"identity_check": 4, "runtime_lineage_capture": 18}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for table_name in TABLES:
        write_rows(folder / f"{table_name}.parquet" / "part-0.parquet", table_name, [])
    with selected_queries(request, spark, str(folder)) as futures:
        yield futures


@pytest.mark.parametrize("query", QUERIES.values())
def test_query_runs_on_empty_tables(results, query):
    assert len(results[query].result()) == EMPTY_INPUT_ROW_COUNTS.get(query.__name__, 0)
