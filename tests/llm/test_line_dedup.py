"""Tests that fuzzy line deduplication matches all-pairs comparison and runs no Python on the executors."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise
from string import ascii_lowercase

import numpy as np
import regex
from pyspark.sql.functions import col, expr, length, max_by, min_by, struct, xxhash64

from feedtrace.llm import line_dedup, queries, simhash
from feedtrace.llm.edit_similarity import (
    character_counts,
    is_edit_similar,
    may_be_edit_similar,
)
from feedtrace.llm.line_dedup import remove_repeated_lines
from feedtrace.llm.simhash import BLOCKS, bucket_pairs, with_simhash
from feedtrace.workspace import Snapshot, materialize
from tests.llm.corpora import (
    Document,
    make_shared_passage_rows,
    documents,
    replace_random_words,
    label_connected_components,
    generate_text,
    read_rows,
)


def normalise_line(line: str) -> str:
    return " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))


def edit_distance(left: str, right: str) -> int:
    """Compute Levenshtein distance with Myers's algorithm, storing a column's +1 and -1 deltas as two bit vectors."""
    char_masks = Counter()
    full_mask = 2 ** len(left) - 1
    for index, char in enumerate(left):
        char_masks[char] |= 1 << index
    vert_pos, vert_neg = full_mask, 0
    for char in right:
        diag_zero = (
            (((char_masks[char] & vert_pos) + vert_pos) ^ vert_pos)
            | char_masks[char]
            | vert_neg
        )
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return len(right) + vert_pos.bit_count() - vert_neg.bit_count()


def find_similar_pairs(lines: list[str]) -> list[tuple[str, str]]:
    """Return line pairs with edit similarity >= 0.8. Long lines are compared only if they share enough word bigrams."""
    bigrams = {line: set(pairwise(line.split())) for line in lines}
    length_filtered = (
        (a, b)
        for a, b in combinations(sorted(lines, key=len), 2)
        if 5 * len(a) >= 4 * len(b)
    )
    candidates = (
        (a, b)
        for a, b in length_filtered
        if len(b) <= 80 or 10 * len(bigrams[a] & bigrams[b]) >= len(bigrams[b])
    )
    return [(a, b) for a, b in candidates if 5 * edit_distance(a, b) <= len(b)]


def brute_force(rows: list[Document]) -> Counter:
    """Return the expected (doc_id, remaining text, removed line numbers) rows, using edit similarity alone."""
    occurrences = {}
    for doc_id, text in sorted({row for row in rows if None not in row}):
        for line_no, line in enumerate(text.split("\n")):
            occurrences.setdefault(normalise_line(line), []).append(
                (doc_id, text, line_no)
            )
    occurrences.pop("", None)
    edges = [
        (occurrences[a][0], occurrences[b][0])
        for a, b in find_similar_pairs(list(occurrences))
    ]
    representatives = set(
        label_connected_components(
            (locations[0] for locations in occurrences.values()), edges
        ).values()
    )
    duplicates = {
        location for locations in occurrences.values() for location in locations
    } - representatives
    results = Counter()
    for doc_id, text in rows:
        lines = dict(enumerate((text or "").split("\n")))
        removed = tuple(
            line_no for line_no in lines if (doc_id, text, line_no) in duplicates
        )
        results[
            doc_id,
            text
            and "\n".join(
                line for line_no, line in lines.items() if line_no not in removed
            ),
            removed,
        ] += 1
    return results


def collect_results(result_df) -> Counter:
    return Counter(
        (row.doc_id, row.text, tuple(row.removed_lines)) for row in result_df.collect()
    )


def make_near_duplicate_rows() -> list[Document]:
    """Build documents that mix boilerplate, near-duplicate lines, word-shuffled lines and unique lines."""
    rng = random.Random(7)
    base_lines = [generate_text(rng, size) for size in (8, 25, 60)]
    lines = [
        replace_random_words(rng, base, rng.randint(0, 3))
        for base in base_lines
        for _ in range(30)
    ]
    lines += [" ".join(rng.sample(base_lines[1].split(), 25)) for _ in range(20)]
    lines += [generate_text(rng, rng.randint(1, 30)) for _ in range(100)] + [
        "",
        "---",
        "Read more!",
        "read  MORE\r",
    ] * 20
    rng.shuffle(lines)
    return [
        (1000 + start, "\n".join(lines[start : start + 5]))
        for start in range(0, len(lines), 5)
    ]


def test_removes_duplicate_lines_within_and_across_documents(spark):
    long_line = generate_text(random.Random(8), 400)
    rows = [
        (2, f"All rights reserved.\n\n{long_line} typo\nown line\nOwn line"),
        (1, f"first\n{long_line}\n\nALL RIGHTS - RESERVED"),
        (3, "First!"),
    ]
    docs_df = documents(spark, rows)
    result_df = remove_repeated_lines(docs_df)
    assert collect_results(result_df) == Counter(
        [(1, rows[1][1], ()), (2, "\nown line", (0, 2, 4)), (3, "", (0,))]
    )
    assert sorted(result_df.columns) == sorted(docs_df.columns)


def test_word_edit_recall_is_at_least_90_percent_at_every_length(spark):
    # The lines and their edits are synthetic.
    rng, rows, similar_ids = random.Random(13), [], {}
    for n_words, n_changes in [(6, 1), (10, 1), (20, 2), (50, 5), (120, 12)]:
        for _ in range(100):
            line = generate_text(rng, n_words)
            edited = replace_random_words(rng, line, n_changes)
            if 5 * edit_distance(line, edited) <= max(len(line), len(edited)):
                similar_ids.setdefault(n_words, set()).add(len(rows))
            rows.append((len(rows), f"{line}\n{edited}"))
    removed = {
        doc_id: line_nos
        for doc_id, _, line_nos in collect_results(
            remove_repeated_lines(documents(spark, rows))
        )
        if line_nos
    }
    recall = {
        n_words: len(ids & removed.keys()) / len(ids)
        for n_words, ids in similar_ids.items()
    }
    assert len(recall) == 5 and min(recall.values()) >= 0.9, recall
    assert removed.keys() <= set().union(*similar_ids.values()) and set(
        removed.values()
    ) == {(1,)}


def test_deduplicates_very_long_lines_with_shifted_words(spark):
    line = generate_text(random.Random(10), 100_000)
    result_df = remove_repeated_lines(
        documents(spark, [(1, line), (2, f"three more words {line}")])
    )
    assert collect_results(result_df) == Counter([(1, line, ()), (2, "", (0,))])


def test_deduplicates_very_long_lines_with_scattered_insertions(spark):
    words = generate_text(random.Random(12), 100_000).split()
    edited = " ".join(
        f"{word} {words[0]}" if index % 50 == 0 else word
        for index, word in enumerate(words)
    )
    result_df = remove_repeated_lines(
        documents(spark, [(1, " ".join(words)), (2, edited)])
    )
    assert collect_results(result_df) == Counter(
        [(1, " ".join(words), ()), (2, "", (0,))]
    )


def test_edit_similarity_fast_paths_match_reference(spark):
    rng = random.Random(11)
    pairs = [("abcde", "abcdx"), ("abcd", "abcx"), ("a a a a a", "a a a a a a")]
    for _ in range(1500):
        chars = rng.choices("aé漢 ", k=rng.randint(1, 120))
        edited = [
            rng.choice(["", "a", "é ", char]) if rng.random() < 0.25 else char
            for char in chars
        ]
        pairs.append(
            (
                normalise_line("".join(chars)) or "a",
                normalise_line("".join(edited)) or "a",
            )
        )
    for _ in range(500):
        words = rng.choices(["a", "of", "the", "été", "lengthy"], k=rng.randint(1, 30))
        edited = [
            rng.choice(["", "to", f"{word} the"]) if rng.random() < 0.25 else word
            for word in words
        ]
        pairs.append((" ".join(words), normalise_line(" ".join(edited)) or "a"))
    pairs_df = spark.createDataFrame(pairs, ["a", "b"]).coalesce(1)
    actual = [
        row[0]
        for row in pairs_df.select(
            is_edit_similar(0.8, pairs_df["a"], pairs_df["b"])
        ).collect()
    ]
    assert actual == [5 * edit_distance(a, b) <= max(len(a), len(b)) for a, b in pairs]
    assert 0.2 < np.mean(actual) < 0.8


def with_typos(
    rng: random.Random, line: str, n_typos: int, alphabet: str = ascii_lowercase
) -> str:
    """Return the line with `n_typos` random character substitutions, deletions or insertions."""
    chars = list(line)
    for index in rng.sample(
        [index for index, char in enumerate(line) if char != " "], n_typos
    ):
        chars[index] = rng.choice(
            [rng.choice(alphabet), "", chars[index] + rng.choice(alphabet)]
        )
    return "".join(chars)


def test_typo_recall_is_at_least_90_percent_for_every_length_and_script(spark):
    # The lines and their typos are synthetic.
    rng = random.Random(14)
    han_chars = "".join(map(chr, range(0x4E00, 0x5600)))
    cases = {}
    for n_words, n_typos in [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
        (10, 2),
        (17, 2),
        (30, 6),
        (30, 10),
        (300, 60),
    ]:
        lines = (
            " ".join("".join(rng.choices(ascii_lowercase, k=6)) for _ in range(n_words))
            for _ in range(200)
        )
        cases[n_words, n_typos] = [
            (line, with_typos(rng, line, n_typos)) for line in lines
        ]
    for n_chars, n_typos in [(10, 1), (40, 1), (40, 3)]:
        lines = ("".join(rng.choices(han_chars, k=n_chars)) for _ in range(200))
        cases["han", n_chars, n_typos] = [
            (line, with_typos(rng, line, n_typos, han_chars)) for line in lines
        ]
    rows = list(
        enumerate("\n".join(pair) for pairs in cases.values() for pair in pairs)
    )
    results = collect_results(remove_repeated_lines(documents(spark, rows)))
    true_positives = Counter(
        doc_id // 200 for doc_id, _, removed in results if removed == (1,)
    )
    recall = {case: true_positives[index] / 200 for index, case in enumerate(cases)}
    assert min(recall.values()) >= 0.9, recall


def create_simhash_df(spark, lines: list[str]):
    lines_df = spark.createDataFrame(list(enumerate(lines)), "node long, text string")
    return materialize(with_simhash(lines_df.withColumn("digest", xxhash64("text"))))


def test_near_duplicates_share_simhash_blocks_and_unrelated_lines_share_none(spark):
    rng = random.Random(9)
    lines = [generate_text(rng, size) for size in (30, 100, 1000, 100_000)]
    lines += [with_typos(rng, line, 1) for line in lines]
    blocks = dict(create_simhash_df(spark, lines).select("node", "blocks").collect())
    for left, right in combinations(range(8), 2):
        n_shared = len(set(blocks[left]) & set(blocks[right]))
        assert n_shared >= BLOCKS / 3 if right == left + 4 else n_shared == 0


def test_candidate_pairs_scale_linearly_with_near_misses_and_include_duplicates(spark):
    rng = random.Random(15)
    passage = generate_text(rng, 30)
    near_misses = [f"{passage} {generate_text(rng, 24)}" for _ in range(4000)]
    lines_df = create_simhash_df(
        spark, near_misses + [with_typos(rng, line, 3) for line in near_misses[:100]]
    )
    n_half_pairs = bucket_pairs(lines_df.where("node % 2 = 0")).count()
    pairs = bucket_pairs(lines_df).select("member.node", "partner.node").collect()
    assert (
        2000 < n_half_pairs
        and len(pairs) < 2.5 * n_half_pairs
        and len(pairs) < BLOCKS * 4000
    )
    assert len({min(pair) for pair in pairs if max(pair) == min(pair) + 4000}) >= 95


def test_no_matches_are_missed_in_oversized_bucket(spark, monkeypatch):
    rows = make_shared_passage_rows()
    id_by_text = {text: doc_id for doc_id, text in rows}
    blocks = dict(
        create_simhash_df(spark, list(id_by_text)).select("node", "blocks").collect()
    )

    def is_candidate_pair(left: list[int], right: list[int]) -> bool:
        hamming_distance = sum(
            ((a ^ b) >> 24 & 255).bit_count() for a, b in zip(left, right)
        )
        return hamming_distance <= simhash._MAX_DISTANCE and not set(left).isdisjoint(
            right
        )

    similar_pairs = [
        (id_by_text[a], id_by_text[b]) for a, b in find_similar_pairs(list(id_by_text))
    ]
    duplicate_ids = {
        max(pair) for pair in similar_pairs if is_candidate_pair(*map(blocks.get, pair))
    }
    assert len(similar_pairs) == 40 and len(duplicate_ids) == 35
    monkeypatch.setattr(simhash, "_TILE_MEMBERS", 20)
    expected = Counter(
        (doc_id, "", (0,)) if doc_id in duplicate_ids else (doc_id, text, ())
        for doc_id, text in rows
    )
    assert collect_results(remove_repeated_lines(documents(spark, rows))) == expected


def test_character_count_filter_has_no_false_negatives(spark):
    # The texts and their edits are synthetic.
    rng = random.Random(19)
    pairs = [
        ("abcde", "abcdx"),
        ("abcd", "abcx"),
        ("𠀀𠀁𠀂𠀃", "𠀀𠀁𠀂𠀃𐐨"),
        ("a", "a"),
    ]
    for size in [rng.randint(1, 120) for _ in range(800)] + [1500] * 20:
        chars, edit_rate = rng.choices("aé漢𠀀 ", k=size), rng.uniform(0.1, 0.5)
        edited = [
            rng.choice(["", "x", f"{char}𐐨"]) if rng.random() < edit_rate else char
            for char in chars
        ]
        pairs.append(
            (
                normalise_line("".join(chars)) or "a",
                normalise_line("".join(edited)) or "a",
            )
        )
    texts_df = spark.createDataFrame(
        list(enumerate(text for pair in pairs for text in pair)),
        "node long, text string",
    )
    line_struct = struct("text", "counts", length("text").alias("length"))
    lines_df = texts_df.join(character_counts(texts_df), "node").select(
        "node", line_struct.alias("line")
    )
    pairs_df = lines_df.groupBy(expr("node DIV 2 AS pair")).agg(
        *(agg_fn("line", "node") for agg_fn in (min_by, max_by))
    )
    a, b = col("a"), col("b")
    predicates = may_be_edit_similar(0.8, a, b), is_edit_similar(
        0.8, a["text"], b["text"], is_likely=False
    )
    _, passed_filter, actual = zip(
        *sorted(pairs_df.toDF("pair", "a", "b").select("pair", *predicates).collect())
    )
    assert list(actual) == [
        5 * edit_distance(*pair) <= max(map(len, pair)) for pair in pairs
    ]
    assert (
        all(passed for passed, is_similar in zip(passed_filter, actual) if is_similar)
        and 0.2 < np.mean(actual) <= np.mean(passed_filter) < 0.8
    )


def test_character_count_filter_avoids_all_pairs_comparison(spark, monkeypatch):
    # Each synthetic line is a shared passage followed by a repeated character unique to that line.
    passage = generate_text(random.Random(20), 30)
    pair_counts = []
    rows = [
        (doc_id, f"{passage} {chr(0x4E00 + doc_id) * (len(passage) // 2)}")
        for doc_id in range(100)
    ]

    def spy_open_pairs(entries_df, *args):
        pairs_df = simhash.open_pairs(entries_df, *args)
        pair_counts.extend(
            [simhash.open_pairs(entries_df, 0.8).count(), pairs_df.count()]
        )
        return pairs_df

    monkeypatch.setattr(line_dedup, "open_pairs", spy_open_pairs)
    assert collect_results(remove_repeated_lines(documents(spark, rows))) == Counter(
        (*row, ()) for row in rows
    )
    n_candidates, n_compared = pair_counts
    assert n_candidates > 2000 and n_compared < len(rows)


def test_very_long_line_and_shuffled_copy_are_not_a_candidate_pair(spark):
    rng = random.Random(16)
    words = generate_text(rng, 100_000).split()
    assert bucket_pairs(
        create_simhash_df(
            spark, [" ".join(words), " ".join(rng.sample(words, len(words)))]
        )
    ).isEmpty()


def test_deduplicates_very_long_lines_without_spaces(spark):
    rng = random.Random(17)
    han_chars = "".join(map(chr, range(0x4E00, 0x5600)))
    line = "".join(rng.choices(han_chars, k=200_000))
    result_df = remove_repeated_lines(
        documents(spark, [(1, line), (2, with_typos(rng, line, 500, han_chars))])
    )
    assert collect_results(result_df) == Counter([(1, line, ()), (2, "", (0,))])


def test_edge_cases_and_near_duplicates_match_brute_force_without_python_udfs(
    spark, odd_rows, monkeypatch
):
    rows = odd_rows + make_near_duplicate_rows()
    docs_df = Snapshot(documents(spark, rows)).rows
    plans = []
    original_init = Snapshot.__init__

    def record_plan(snapshot, df, **totals):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        original_init(snapshot, df, **totals)

    monkeypatch.setattr(Snapshot, "__init__", record_plan)
    assert collect_results(
        Snapshot(remove_repeated_lines(docs_df)).rows
    ) == brute_force(rows)
    assert not regex.search("Python|Pandas|Arrow|RDD", "".join(plans))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force(read_rows(sample_dir, "documents", "doc_id", "text"))
    assert collect_results(queries.line_dedup(spark, sample_dir)) == expected
