"""Reruns expire superseded lineage edges, and validity intervals support point-in-time queries."""

from __future__ import annotations

from datetime import datetime

from feedtrace.operators.edge_validity import get_edges_as_of
from feedtrace.plans.event_log import save_edge_validity
from tests.support import assert_rows_equal, create_df


def output(sources: str | None) -> dict:
    input_fields = [
        {"namespace": "n", "name": "in", "field": field} for field in sources or ""
    ]
    lineage = (
        None if sources is None else [{"field": "x", "input_fields": input_fields}]
    )
    return {"namespace": "n", "name": "out", "column_lineage": lineage}


def make_event(
    event_id: str, day: int, *sources: str | None, kind: str = "COMPLETE"
) -> dict:
    event_time = datetime(2025, 3, day)
    return {
        "event_id": event_id,
        "event_type": kind,
        "event_time": event_time,
        "outputs": [*map(output, sources)],
    }


def test_removed_and_restored_edge_has_two_validity_intervals(spark, tmp_path):
    events = [
        make_event("e1", 1, "ab"),
        make_event("e3", 2, "ab"),
        make_event("e2", 2, "z", "a", None),
        make_event("e6", 5, ""),
    ]
    events += [
        make_event("e4", 3, None),
        make_event("e5", 4, "z", kind="FAIL"),
        make_event("e7", 6, "c"),
        events[0],
    ]
    validity_df = save_edge_validity(
        create_df(spark, "lineage_events", events), str(tmp_path)
    )
    expected_intervals = [
        ("a", "e1", "e6"),
        ("b", "e1", "e2"),
        ("b", "e3", "e6"),
        ("c", "e7", None),
    ]
    assert_rows_equal(
        validity_df.select("in_field", "from_event_id", "to_event_id"),
        expected_intervals,
    )
    for day, fields in [(2, "ab"), (5, ""), (31, "c")]:
        assert_rows_equal(
            get_edges_as_of(validity_df, datetime(2025, 3, day)).select("in_field"),
            [(field,) for field in fields],
        )
