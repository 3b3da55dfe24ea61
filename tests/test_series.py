"""Test label matchers, evaluation timestamps and approximate aggregations on metric series."""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

import pytest

from feedtrace.operators import cardinality, series
from feedtrace.queries import arrivals, arrivals_sql, metrics, metrics_sql
from tests.support import assert_rows_equal, create_df, collect_rows, query_duckdb

MIDNIGHT = datetime(2025, 3, 30)


def create_samples_df(spark, rows: list[dict]):
    defaults = {
        "metric": "up",
        "instance": "b1",
        "job": "jmx",
        "ts": MIDNIGHT,
        "value": 1.0,
    }
    return create_df(
        spark,
        "metric_samples",
        [{**defaults, "sample_id": index, **row} for index, row in enumerate(rows)],
    )


@pytest.mark.parametrize(
    ("matchers", "expected"),
    [
        ({"equal": {"topic": "pay"}}, [0]),
        ({"equal": {"topic": ""}}, [2, 3]),
        ({"equal": {"topic": ["pay", "repay"], "metric": "up"}}, [0, 1]),
        ({"matching": {"topic": "pay"}}, [0]),
        ({"matching": {"topic": ".+", "metric": "u."}}, [0, 1]),
        ({"matching": {"topic": "|repay"}}, [1, 2, 3]),
    ],
)
def test_matchers_require_full_match_and_treat_missing_labels_as_empty(
    spark, matchers, expected
):
    samples = create_samples_df(
        spark, [{"topic": topic} for topic in ["pay", "repay", "", None]]
    )
    assert_rows_equal(
        series.select_series(samples, **matchers).select("sample_id"),
        [(sample_id,) for sample_id in expected],
    )


@pytest.mark.parametrize(
    ("at", "look_back", "expected"),
    [(5, 5, []), (5, 6, [(1.0,)]), (10, 5, [(3.0,)]), (11, 20, [(3.0,)]), (-1, 5, [])],
)
def test_instant_vector_respects_evaluation_time_and_lookback(
    spark, at, look_back, expected
):
    points = [(0, 1.0), (10, 2.0), (10, 3.0), (11, float("nan"))]
    samples = create_samples_df(
        spark,
        [
            {"ts": MIDNIGHT + timedelta(minutes=m), "value": value}
            for m, value in points
        ],
    )
    vector = series.get_instant_vector(
        samples, MIDNIGHT + timedelta(minutes=at), timedelta(minutes=look_back)
    )
    assert_rows_equal(vector.select("value"), expected)


@pytest.mark.parametrize(
    ("step", "look_back"), [(60, 300), (600, 90), (45, 100), (900, 7200)]
)
def test_instant_vectors_match_brute_force_across_step_sizes(spark, step, look_back):
    rng = Random(step)
    points = [
        (rng.choice("abc"), rng.randrange(0, 200_000, 15), float(index))
        for index in range(900)
    ]
    samples = create_samples_df(
        spark,
        [
            {"topic": t, "ts": MIDNIGHT + timedelta(seconds=s), "value": v}
            for t, s, v in points
        ],
    )
    expected = {
        (MIDNIGHT + timedelta(seconds=eval_time), topic): value
        for topic, sample_time, value in sorted(points)
        for eval_time in range(
            -(-sample_time // step) * step, sample_time + look_back, step
        )
    }
    vectors = series.evaluate_instant_vectors(
        samples,
        ["topic"],
        step=timedelta(seconds=step),
        look_back=timedelta(seconds=look_back),
    )
    assert_rows_equal(vectors, [(*key, value) for key, value in expected.items()])


def test_outages_span_day_boundaries_and_sample_gaps(spark):
    states = {
        0: 1,
        1: 0,
        2: 1,
        3: 0,
        50: 0,
        61: 0,
        62: 0,
        9000: 0,
        9001: 1,
        9002: 0,
        9059: 0,
        20000: 1,
        20001: 0,
    }
    timestamps = {minute: MIDNIGHT + timedelta(minutes=minute) for minute in states}
    samples = create_samples_df(
        spark,
        [
            {"ts": timestamps[minute], "value": float(value)}
            for minute, value in states.items()
        ],
    )
    assert_rows_equal(
        series.find_zero_runs(samples).drop(*series.SERIES_KEY),
        [
            (timestamps[1], timestamps[1], timestamps[2], 1),
            (timestamps[3], timestamps[9000], timestamps[9001], 5),
            (timestamps[9002], timestamps[9059], timestamps[20000], 2),
            (timestamps[20001], timestamps[20001], None, 1),
        ],
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            metrics.approx_series_cardinality,
            metrics_sql.EXACT_SERIES_CARDINALITY,
            id="batch",
        ),
        pytest.param(
            metrics.stream_approx_active_counts,
            metrics_sql.EXACT_ACTIVE_COUNTS,
            id="stream",
        ),
    ],
)
def test_approx_counts_are_within_tolerance(spark, tables_dir, query, sql):
    result = query(spark, tables_dir)
    exact_columns = [name for name in result.columns if not name.startswith("approx_")]
    expected_by_key = {
        tuple(row[name] for name in exact_columns): row
        for row in query_duckdb(tables_dir, sql)
    }
    assert_rows_equal(result.select(*exact_columns), expected_by_key)
    for row in collect_rows(result):
        expected = expected_by_key[tuple(row.pop(name) for name in exact_columns)]
        assert all(
            abs(estimate - expected[name]) <= max(2, 0.05 * expected[name])
            for name, estimate in row.items()
        )


def test_approx_counts_are_within_tolerance_at_high_cardinality(spark):
    samples = spark.sql(
        "SELECT 'up' metric, 'c' cluster, string(id % 3000) instance, 'j' job, string(null) name,"
        " string(id % 70000) topic, 0 ts FROM range(600000)"
    )
    (row,) = collect_rows(cardinality.estimate_series_cardinality(samples))
    estimates = [row["approx_series"], row["approx_topics"], row["approx_instances"]]
    assert estimates == pytest.approx([210_000, 70_000, 3000], rel=0.05)


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, tables_dir):
    delays = {
        row["convention"]: row["delays"]
        for row in query_duckdb(tables_dir, arrivals_sql.EXACT_ARRIVAL_DELAYS)
    }
    result = arrivals.approx_arrival_delays(spark, tables_dir)
    assert_rows_equal(
        result.select("convention", "files"),
        [(name, len(values)) for name, values in delays.items()],
    )
    for row in collect_rows(result):
        values = delays[row["convention"]]
        for quantile, value in zip([0.5, 0.9, 0.99], list(row.values())[2:]):
            assert value in values
            assert sum(delay <= value for delay in values) >= (quantile - 0.005) * len(
                values
            )
            assert sum(delay < value for delay in values) <= (quantile + 0.005) * len(
                values
            )
