"""Test that substring deduplication matches a brute-force index of all windows, regardless of sketch accuracy."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import pytest

from feedtrace.llm import queries
from feedtrace.llm.frames import select_keyed_texts
from feedtrace.llm.substring_dedup import estimated_repeats, remove_repeated_passages
from tests.llm.corpora import (
    Document,
    documents,
    replace_random_words,
    generate_text,
    read_rows,
    collect_row_counts,
    words,
)


def brute_force(rows: list[Document], window: int) -> Counter:
    """Return a Counter of expected (doc_id, n_words, n_removed, retained text, removed positions) rows."""

    def get_windows(doc_id, text):
        doc_words = words(text) if doc_id is not None else []
        return [
            (start, " ".join(doc_words[start : start + window]))
            for start in range(len(doc_words) - window + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in rows:
        for _, ngram in get_windows(doc_id, text):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    results = Counter()
    for doc_id, text in rows:
        starts = [
            start
            for start, ngram in get_windows(doc_id, text)
            if min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        retained_text = " ".join(
            word
            for position, word in enumerate(words(text))
            if position not in removed_positions
        )
        results[
            doc_id,
            len(words(text)),
            len(removed_positions),
            retained_text,
            tuple(sorted(removed_positions)),
        ] += 1
    return results


def run_substring_dedup(spark, rows: list[Document], **options: int) -> Counter:
    results = remove_repeated_passages(documents(spark, rows), **options).collect()
    return Counter(
        (*row[:4], tuple(position for span in row.removed for position in range(*span)))
        for row in results
    )


def test_injected_duplicates_and_edge_cases_match_brute_force(spark, odd_rows):
    rng = random.Random(2)
    passage = generate_text(rng, 50)
    base_text = generate_text(rng, 400)
    rows = [
        *odd_rows,
        *(
            (200 + n, f"{generate_text(rng, n)} {passage} {generate_text(rng, 30 - n)}")
            for n in range(31)
        ),
        (300, passage.replace(" ", "\t\r\n")),
        (301, passage.rpartition(" ")[0]),
        (302, passage.upper()),
        (303, f"{base_text} {base_text}"),
        (304, replace_random_words(rng, base_text, 4)),
        (305, "la " * 500),
        *[(306, "la " * 50)] * 2,
        (307, max((text or "" for _, text in odd_rows), key=len)[-5000:]),
    ]
    assert run_substring_dedup(spark, rows) == brute_force(rows, 50)


@pytest.mark.parametrize(("window", "anchors_per_block"), [(1, 12), (7, 1), (8, 10**6)])
def test_dense_duplicates_match_brute_force_with_sparse_or_saturated_sketch(
    spark, window, anchors_per_block
):
    rng = random.Random(window)
    rows = [
        (rng.randrange(200), " ".join(rng.choices("abc", k=rng.randrange(60))))
        for _ in range(120)
    ]
    assert run_substring_dedup(
        spark, rows, window=window, anchors_per_block=anchors_per_block
    ) == brute_force(rows, window)


def test_sharded_sketch_finds_all_duplicates_with_few_false_positives(spark):
    rng = random.Random(3)
    rows = [(doc_id, generate_text(rng, 1000)) for doc_id in range(250)]
    docs_df = select_keyed_texts(documents(spark, [*rows, (250, rows[0][1])]))
    candidates_df = estimated_repeats(docs_df, window=9, anchors_per_block=2)
    candidate_counts = Counter(
        dict(candidates_df.groupBy("doc_id").sum("count").collect())
    )
    assert candidate_counts.pop(0) == candidate_counts.pop(250) == 992
    assert candidate_counts.total() < 0.01 * 250 * 992


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(spark, []) == Counter()


def test_query_returns_hash_of_retained_text(spark, sample_dir):
    expected = brute_force(read_rows(sample_dir, "documents", "doc_id", "text"), 50)
    assert any(row[2] for row in expected)
    assert collect_row_counts(queries.substring_dedup(spark, sample_dir)) == Counter(
        (*row[:3], sha256(row[3].encode()).hexdigest()) for row in expected
    )
