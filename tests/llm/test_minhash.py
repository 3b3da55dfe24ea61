"""Tests that ProbMinHash estimates probability Jaccard and its duplicate classes match all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from feedtrace.llm import minhash, queries
from tests.llm.corpora import (
    Document,
    documents,
    replace_random_words,
    label_connected_components,
    generate_text,
    read_rows,
    collect_row_counts,
    words,
)


def shingles(text: str) -> Counter:
    tokens = words(text.lower())
    return Counter(
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    )


def similarity(left: Counter, right: Counter) -> float:
    intersection = Counter(
        (left[key], right[key]) for key in left.keys() & right.keys()
    )
    union = (
        Counter((left[key], right[key]) for key in left.keys() | right.keys())
        if intersection
        else {}
    )
    return sum(
        n / sum(m * max(a / x, b / y) for (a, b), m in union.items())
        for (x, y), n in intersection.items()
    )


def brute_force(rows: list[Document]) -> Counter:
    """Return the expected (doc_id, class_id, kept) rows by comparing all document pairs."""
    doc_shingles = {row: shingles(row[1]) for row in rows if None not in row}
    edges = [
        (a, b)
        for a, b in combinations(doc_shingles, 2)
        if similarity(doc_shingles[a], doc_shingles[b]) >= 0.8
    ]
    representatives = label_connected_components(doc_shingles, edges)
    return Counter(
        (row[0], representatives.get(row, row)[0], representatives.get(row, row) == row)
        for row in rows
    )


def make_near_duplicate_rows() -> list[Document]:
    """Build variants above and below the threshold, a chain of edits, texts sharing a passage and exact duplicates."""
    rng = random.Random(4)
    base = generate_text(rng, 150)
    passage = generate_text(rng, 80)
    chain = [generate_text(rng, 100)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts = [
        base,
        *(replace_random_words(rng, base, rng.randint(1, 6)) for _ in range(150)),
        *chain,
    ]
    texts += [f"{passage} {generate_text(rng, rng.randint(5, 40))}" for _ in range(100)]
    texts += [
        base.upper(),
        base.replace(" ", "\n"),
        *["very short"] * 20,
        "a b c d e f g h",
        "a b c d e f g h i",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, 1000))


@pytest.mark.parametrize("seed", range(5))
def test_signature_match_rate_estimates_probability_jaccard(seed):
    rng = random.Random(seed)
    phrases = [generate_text(rng, 7) for _ in range(6)]
    texts = [
        " ".join(rng.choices(phrases, [rng.random() ** 2 for _ in phrases], k=60))
        for _ in range(2)
    ]
    weighted_sets = minhash.weighted_shingles(pa.array(texts), 5)
    expected = similarity(*map(shingles, texts))
    assert minhash.probability_jaccard(*weighted_sets) == pytest.approx(expected)
    assert np.equal(
        *minhash.minhash_signatures(weighted_sets, 8192)
    ).mean() == pytest.approx(expected, abs=0.025)


def test_signature_does_not_depend_on_other_texts_in_batch():
    rng = random.Random(5)
    weighted_sets = minhash.weighted_shingles(
        pa.array([generate_text(rng, size) for size in (0, 1, 30, 5000)]), 5
    )
    assert minhash.minhash_signatures(weighted_sets, 64).tolist() == [
        minhash.minhash_signatures([weighted_set], 64)[0].tolist()
        for weighted_set in weighted_sets
    ]


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    rng, pairs = random.Random(8), []
    for size in [*range(5, 400), *range(1000, 4500, 50)]:
        text = " ".join([generate_text(rng, size)] * rng.choice([1, 1, 3]))
        pairs.append(
            (
                text,
                f"{replace_random_words(rng, text, rng.randint(0, size // 20))} {generate_text(rng, rng.randint(0, size // 8))}",
            )
        )
        pairs.append((f"{'la ' * 10 * size}{text}", "la " * size))
        pairs.append(
            tuple(
                f"{'la ' * rng.randint(3 * size, 15 * size)}{generate_text(rng, size)}"
                for _ in range(2)
            )
        )
    sketch = minhash.parity_sketches(5)
    sketches_df = spark.createDataFrame(pairs, ["a", "b"]).withColumns(
        {"one": sketch("a"), "other": sketch("b")}
    )
    filter_results = sketches_df.select(
        "a", "b", minhash.may_reach(0.8, sketches_df["one"], sketches_df["other"])
    ).collect()
    scored = [
        (similarity(shingles(a), shingles(b)), min(shingles(a).values()), passed)
        for a, b, passed in filter_results
    ]
    assert Counter(passed for score, _, passed in scored if score >= 0.8).keys() == {
        True
    }
    assert (
        np.mean(
            [
                passed
                for score, min_weight, passed in scored
                if score < 0.7 and min_weight == 1
            ]
        )
        < 0.05
    )


def test_duplicate_classes_match_brute_force(spark, odd_rows):
    rows = odd_rows + make_near_duplicate_rows()
    assert collect_row_counts(
        minhash.near_duplicate_classes(documents(spark, rows))
    ) == brute_force(rows)


def test_keeps_one_unmodified_row_per_duplicate_class(spark):
    rng = random.Random(6)
    text = generate_text(rng, 200)
    other_text = generate_text(rng, 50)
    expected_rows = [(1, text), (3, other_text), (4, None), (5, None), (None, text)]
    docs_df = documents(
        spark,
        [*expected_rows, (1, text), (2, replace_random_words(rng, text, 1)), (3, text)],
    )
    assert collect_row_counts(
        minhash.drop_near_duplicates(docs_df)
    ) == collect_row_counts(documents(spark, expected_rows))


def test_empty_input_returns_no_rows(spark):
    assert minhash.near_duplicate_classes(documents(spark, [])).collect() == []


def test_query_finds_duplicates_in_sample_data(spark, sample_dir):
    expected = brute_force(read_rows(sample_dir, "documents", "doc_id", "text"))
    assert not all(is_kept for _, _, is_kept in expected)
    assert collect_row_counts(queries.minhash_dedup(spark, sample_dir)) == expected
