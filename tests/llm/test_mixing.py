"""Tests that source mix targets match a reference reallocation and are tracked throughout the schedule."""

from __future__ import annotations

import random
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql.functions import lit, xxhash64

from feedtrace.llm import queries
from feedtrace.llm.mixing import plan_mix
from feedtrace.session import temporary_settings
from tests.llm.corpora import (
    documents,
    generate_text,
    read_rows,
    collect_row_counts,
    words,
)

SOURCE = ", source string"


def expected_targets(rows: list[tuple]) -> dict:
    """Allocate 150% of the total word count by cycling weights 3, 1, 2, capping each source at twice its size."""
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((3, 1, 2))
        )
    )
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            s: (1.5 * sizes.total() - sum(capped.values())) * w / sum(uncapped.values())
            for s, w in uncapped.items()
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in shares
                if shares[source] > 2 * sizes[source]
            }
        ):
            return capped | shares
        capped |= newly_capped


def make_skewed_rows() -> list[tuple]:
    rng = random.Random(1)
    sources = ["hot"] * 300 + ["B", "a", "", None, "￿", "🙂"] * 70 + ["rare"] * 3
    rows = [
        (doc_id, generate_text(rng, rng.randint(1, 40)), source)
        for doc_id, source in enumerate(sources)
    ]
    return rows + [(5000, None, "silent"), (5001, " \n", "silent"), (5002, "", "hot")]


def assert_usage_matches_targets(usage_df, rows: list[tuple]) -> None:
    actual = {row.doc_id: row for row in usage_df.collect()}
    targets = expected_targets(rows)
    assert {doc_id: row.size for doc_id, row in actual.items()} == {
        i: len(words(text)) for i, text, _ in rows
    }
    max_doc_size = max(row.size for row in actual.values())
    for source, target in targets.items():
        source_rows = [actual[doc_id] for doc_id, _, name in rows if name == source]
        assert all(
            row.target == pytest.approx(target)
            and row.taken in (0, row.size, 2 * row.size)
            for row in source_rows
        )
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert abs(sum(row.taken for row in source_rows) - target) <= max_doc_size
        assert not {0, 2} <= {row.taken // row.size for row in source_rows if row.size}
    assert (
        abs(sum(row.taken for row in actual.values()) - sum(targets.values()))
        <= max_doc_size / 2 + 1
    )


def test_usage_meets_targets_and_does_not_depend_on_partitioning(spark):
    rows = make_skewed_rows()
    usage_df = queries.plan_standard_mix(documents(spark, rows, SOURCE)).usage()
    assert_usage_matches_targets(usage_df, rows)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "9",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, shuffle_conf):
        assert collect_row_counts(
            queries.plan_standard_mix(documents(spark, reversed(rows), SOURCE)).usage()
        ) == collect_row_counts(usage_df)


def test_mix_is_ordered_by_virtual_finish_time(spark):
    docs_df = documents(spark, make_skewed_rows(), SOURCE)
    weights = {"hot": 5, "a": 2, None: 1, "B": 0}
    mixed_rows = (
        plan_mix(docs_df, weights, budget_share=0.25, seed=7)
        .documents(docs_df, "start")
        .orderBy("start")
        .collect()
    )
    words_served, finish_times = Counter(), []
    for row in mixed_rows:
        assert row.start == words_served.total()
        words_served[row.source] += len(words(row.text))
        finish_times.append(words_served[row.source] / weights[row.source])
    assert finish_times == sorted(finish_times) and set(words_served) == {
        "hot",
        "a",
        None,
    }
    hot_ids = [row.doc_id for row in mixed_rows if row.source == "hot"]
    assert hot_ids != sorted(hot_ids)


def simulate_fair_queue(
    queues: dict, sizes: dict, targets: dict
) -> list[tuple[int, int]]:
    """Schedule documents by earliest virtual finish time until the budget is spent. Return (doc_id, start) pairs."""
    words_served, schedule = Counter(), []
    while active_sources := sorted(
        (source for source in queues if queues[source]),
        key=lambda name: (name is None, name),
    ):
        source = min(
            active_sources,
            key=lambda name: (words_served[name] + sizes[queues[name][0]])
            / targets[name],
        )
        doc_id = queues[source].pop(0)
        if words_served.total() + sizes[doc_id] / 2 > 1.5 * sum(sizes.values()):
            break
        schedule.append((doc_id, words_served.total()))
        words_served[source] += sizes[doc_id]
    return schedule


def test_mix_matches_reference_fair_queue(spark):
    rows = make_skewed_rows()
    mix = queries.plan_standard_mix(documents(spark, rows, SOURCE))
    sizes = {i: len(words(text)) for i, text, _ in rows}
    sources = {i: source for i, _, source in rows}
    epoch_hashes = mix.entries.select(
        "entry.doc_id", *(xxhash64(lit(0), lit(n), "entry") for n in (1, 2))
    ).collect()
    queues = {source: [] for source in sources.values()}
    for _, _, doc_id in sorted(
        (epoch, row[epoch], row.doc_id) for row in epoch_hashes for epoch in (1, 2)
    ):
        if sizes[doc_id]:
            queues[sources[doc_id]].append(doc_id)
    usage_rows = mix.usage().collect()
    targets = {sources[row.doc_id]: row.target for row in usage_rows}
    assert targets == pytest.approx(expected_targets(rows))

    expected = simulate_fair_queue(queues, sizes, targets)
    assert collect_row_counts(mix.schedule.select("entry.doc_id", "start")) == Counter(
        expected
    )
    doc_counts = Counter(doc_id for doc_id, _ in expected)
    assert {row.doc_id: row.taken for row in usage_rows} == {
        doc_id: doc_counts[doc_id] * size for doc_id, size in sizes.items()
    }


def test_edge_case_rows_are_fully_used_when_budget_exceeds_max_epochs(spark, odd_rows):
    rows = [
        (doc_id, text, None if doc_id is None else f"s{doc_id % 3}")
        for doc_id, text in odd_rows
    ]
    docs_df = documents(spark, rows, SOURCE)
    mix = plan_mix(docs_df, [1], budget_share=9, max_epochs=2)
    assert collect_row_counts(mix.usage().select("doc_id", "taken")) == Counter(
        (i, 2 * len(words(text))) for i, text, _ in rows
    )
    assert collect_row_counts(mix.documents(docs_df)) == collect_row_counts(
        documents(spark, [row for row in rows if words(row[1])] * 2, SOURCE)
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_has_zero_usage(spark, rows):
    usage_df = queries.plan_standard_mix(documents(spark, rows, SOURCE)).usage()
    assert collect_row_counts(usage_df) == Counter(
        (row[0], 0, 0, 0.0, 0) for row in rows
    )


def test_query_meets_targets_on_sample_data(spark, sample_dir):
    assert_usage_matches_targets(
        queries.source_mix(spark, sample_dir),
        read_rows(sample_dir, "documents", "doc_id", "text", "source"),
    )
