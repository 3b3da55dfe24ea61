"""Tests that periodic run detection matches a brute-force search over every period and position."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from feedtrace.llm.periodic_runs import find_runs, build_suffix_array
from tests.llm.corpora import documents, generate_text, words


def brute_force(
    text: str | None, min_length: int = 24, min_repeats: int = 3
) -> tuple[tuple, str]:
    """Return the periodic runs in a text, and the text with each run collapsed to its first period."""
    tokens, periods = words(text), {}
    token_ids = np.unique(np.array(tokens, object), return_inverse=True)[1].astype(
        np.int32
    )
    for period in range(1, len(tokens) // min_repeats + 1):
        matches = token_ids[period:] == token_ids[:-period]
        min_matches = max(min_length, min_repeats * period) - period
        if np.count_nonzero(matches) >= min_matches:
            for start, end in (
                np.flatnonzero(np.diff(matches, prepend=False, append=False))
                .reshape(-1, 2)
                .tolist()
            ):
                if end - start >= min_matches:
                    periods.setdefault((start, end - start + period), period)
    runs = sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )
    dropped_indices = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return tuple(runs), " ".join(
        word for index, word in enumerate(tokens) if index not in dropped_indices
    )


def collect_results(result_df) -> Counter:
    return Counter(
        (row.doc_id, row.n_words, tuple(map(tuple, row.runs)), row.collapsed)
        for row in result_df.collect()
    )


def make_periodic_texts() -> list[str]:
    """Generate synthetic texts with nested, overlapping, adjacent and recurring runs."""
    rng = random.Random(3)
    fibonacci_words = ["a", "ab"]
    while len(fibonacci_words[-1]) < 900:
        fibonacci_words.append(fibonacci_words[-1] + fibonacci_words[-2])

    def generate_nested_runs(depth: int) -> str:
        unit = "".join(
            generate_nested_runs(depth - 1) if depth else rng.choice("abc")
            for _ in range(rng.randint(1, 2))
        )
        return (unit * 9)[: rng.randint(1, 7 * len(unit))]

    sequences = [
        *fibonacci_words,
        *(generate_nested_runs(rng.randint(1, 3)) for _ in range(300)),
        *("a" * size for size in (23, 24, 24, 25)),
    ]
    sequences += ["".join(rng.choices("ab", weights=(9, 1), k=300)) for _ in range(40)]
    return [" ".join(sequence) for sequence in [*sequences, "b".join(["a" * 1200] * 4)]]


def test_detects_and_collapses_repeated_phrase(spark):
    docs_df = documents(spark, [(1, "Offer:  " + "buy it\nnow " * 9 + "buy more")])
    result_df = find_runs(docs_df)
    assert collect_results(result_df) == Counter(
        [(1, 30, ((1, 28, 3),), "Offer: buy it now more")]
    )
    assert set(result_df.columns) == {*docs_df.columns, "n_words", "runs", "collapsed"}
    assert collect_results(find_runs(result_df)) == collect_results(result_df)


@pytest.mark.parametrize("limits", [(24, 3), (2, 2), (7, 5)])
def test_periodic_texts_match_brute_force(spark, limits):
    rows = list(enumerate(make_periodic_texts()))
    expected = Counter(
        (doc_id, len(words(text)), *brute_force(text, *limits)) for doc_id, text in rows
    )
    assert collect_results(find_runs(documents(spark, rows), *limits)) == expected
    assert sum(len(row[2]) for row in expected) > 200


def test_edge_case_rows_match_brute_force(spark, odd_rows):
    rows = odd_rows + [
        (doc_id, f"{text} " * 30) for doc_id, text in odd_rows if len(text or "") < 200
    ]
    expected = Counter(
        (doc_id, len(words(text)), *brute_force(text)) for doc_id, text in rows
    )
    assert collect_results(find_runs(documents(spark, rows))) == expected


def test_detects_very_long_runs_and_periods_without_splitting(spark):
    passage = generate_text(random.Random(4), 40_000)
    single_word_run = "a " * 150_000
    result_df = find_runs(
        documents(
            spark,
            [(1, f"{passage} " * 3), (2, f"{single_word_run}b {single_word_run}")],
        )
    )
    assert collect_results(result_df) == Counter(
        [
            (1, 120_000, ((0, 120_000, 40_000),), passage),
            (2, 300_001, ((0, 150_000, 1), (150_001, 150_000, 1)), "a b a"),
        ]
    )


def test_builds_suffix_and_lcp_arrays():
    suffix_array, lcp = build_suffix_array(np.frombuffer(b"banana$", np.uint8))
    assert (suffix_array.tolist(), lcp.tolist()) == (
        [6, 5, 3, 1, 0, 4, 2],
        [0, 1, 3, 0, 0, 2],
    )


def test_handles_empty_input_and_null_text(spark):
    assert find_runs(documents(spark, [])).collect() == []
    assert collect_results(find_runs(documents(spark, [(None, None)]))) == Counter(
        [(None, 0, (), "")]
    )
