"""Tests that phrase mining matches exhaustive n-gram counting regardless of sample quality."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from feedtrace.llm import bundled_counts, phrase_counts, queries
from feedtrace.llm.collocations import mine_collocations, rank_collocations
from feedtrace.llm.phrase_counts import frequent_phrases
from tests.llm.corpora import documents, generate_text, read_rows, collect_row_counts


def count_ngrams(rows: list[tuple]) -> Counter:
    """Count n-grams of up to four words per language. The empty n-gram holds the total word count."""
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            tokens = tuple(re.findall(r"[^\x20\x09]+", segment))
            spans = (
                (start, end)
                for start in range(len(tokens))
                for end in range(start, min(start + 4, len(tokens)) + 1)
            )
            counts.update(
                ("und" if lang is None else lang, tokens[start:end])
                for start, end in spans
            )
    return counts


def brute_force(rows: list[tuple], min_count: int, top: int) -> Counter:
    counts = count_ngrams(rows)
    subsumed = set()
    scored = []
    ranks = Counter()
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    for (lang, ngram), count in candidates.items():
        subphrases = {
            ngram[start:end]
            for start in range(4)
            for end in range(start + 2, len(ngram) + 1)
        } - {ngram}
        subsumed |= {
            (lang, subphrase)
            for subphrase in subphrases
            if 100 * count >= 80 * counts[lang, subphrase]
        }
    for lang, ngram in candidates.keys() - subsumed:
        count = counts[lang, ngram]
        split_counts = [
            (counts[lang, ngram[:split]], counts[lang, ngram[split:]])
            for split in range(1, len(ngram))
        ]
        weakest_split = min(
            split_counts, key=lambda pair: 2_000_000 * count // sum(pair)
        )
        scored.append(
            (
                -(2_000_000 * count // sum(weakest_split)),
                -count,
                " ".join(ngram).encode(),
                lang,
                weakest_split,
            )
        )
    results = Counter()
    for score, count, phrase, lang, weakest_split in sorted(scored):
        ranks[lang] += 1
        results[
            lang,
            ranks[lang],
            phrase.decode(),
            -count,
            *weakest_split,
            counts[lang, ()],
            -score,
        ] = (
            ranks[lang] <= top
        )
    return +results


@pytest.fixture(scope="module")
def rows(odd_rows) -> list[tuple]:
    """Edge-case rows, synthetic small-vocabulary texts, and phrases that are frequent within a single document."""
    rng = random.Random(5)
    tokens = [
        "of",
        "the",
        "New York",
        "new",
        "É",
        "é",
        "a\xa0b",
        "at\tlast",
        "as well  as",
        *".!\r\x0b-",
    ]
    texts = [" ".join(rng.choices(tokens, k=rng.randint(0, 80))) for _ in range(150)]
    texts += [f"{generate_text(rng, 6)}, " * repeats for repeats in (4, 5, 5, 9)] + [
        "ha " * 8,
        "￿ x. " * 5 + "🙂 y. " * 5,
    ]
    doc_rows = odd_rows + list(enumerate(texts, 1000))
    return [(*row, rng.choice(["en", "en", "", "und", None])) for row in doc_rows] + [
        (1, "so so", "xx")
    ] * 5


@pytest.mark.parametrize(
    "options, passes",
    [
        ({"sample_share": 0}, {4}),
        ({"sample_share": 0.3}, {2, 3, 4}),
        ({"sample_share": 1}, {1}),
        ({"filter_bytes": 8}, {1}),
    ],
)
def test_counts_are_exact_for_any_candidate_set(
    spark, rows, monkeypatch, options, passes
):
    calls, original_count = [], phrase_counts._count
    monkeypatch.setattr(
        phrase_counts, "_count", lambda *args: calls.append(1) or original_count(*args)
    )
    actual = collect_row_counts(
        frequent_phrases(
            documents(spark, rows, ", lang string"), min_count=5, **options
        )
    )
    counts = count_ngrams(rows).items()
    assert actual == Counter(
        (lang, " ".join(ngram), len(ngram), count)
        for (lang, ngram), count in counts
        if count >= 5
    )
    assert len(calls) - 1 in passes


def test_ranking_matches_brute_force_when_buckets_are_split(spark, rows, monkeypatch):
    monkeypatch.setattr(bundled_counts, "_BYTES_PER_BUCKET", 1000)
    expected = brute_force(rows, min_count=5, top=60)
    assert (
        collect_row_counts(
            mine_collocations(
                documents(spark, rows, ", lang string"), top=60, min_count=5
            )
        )
        == expected
    )
    assert {row[0] for row in expected} == {"en", "", "und", "xx"} and max(
        row[1] for row in expected
    ) == 60


def test_scores_are_exact_beyond_64_bits(spark):
    max_long = 2**63 - 1
    counts = [
        ("en", "", 0, max_long),
        ("en", "a", 1, max_long),
        ("en", "a a", 2, max_long - 1),
        ("en", "a a a", 3, max_long // 2),
    ]
    ranked_df = rank_collocations(
        spark.createDataFrame(
            counts, "lang string, phrase string, size int, count long"
        )
    )
    assert collect_row_counts(ranked_df.select("phrase", "score")) == Counter(
        [("a a", 999_999), ("a a a", 499_999)]
    )


def test_empty_input_returns_no_collocations(spark):
    assert mine_collocations(documents(spark, [], ", lang string")).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, data_dir):
    sample_dir = str(data_dir / "sf0.01")
    expected = brute_force(
        read_rows(sample_dir, "documents", "doc_id", "text", "lang"),
        min_count=30,
        top=2000,
    )
    assert (
        expected
        and collect_row_counts(queries.phrase_collocations(spark, sample_dir))
        == expected
    )
