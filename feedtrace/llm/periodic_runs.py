"""Detect periodic runs (consecutive repeats of a phrase), such as spam and text generation loops.

In a run with period q, the suffixes at its start and q words later share a long prefix. The algorithm builds a suffix
array and merges adjacent suffixes with union-find in descending order of longest common prefix (LCP), much as Kruskal's
algorithm merges by weight. Each component keeps its positions sorted. Two positions that become adjacent in a merge
have exactly that LCP, and if their distance is at most the LCP, it is the smallest period of a run.

This takes O(n log² n) time for n words, regardless of period. Documents are independent, so no shuffle is needed.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from math import inf
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedtrace.llm import batches as arrays

_RUN_FIELDS = ["start", "length", "period"]
_RESULT_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
# Sorted sets are split into blocks of about this size, so inserts move little memory even in large sets.
_BLOCK = 512

# A sorted set of positions, stored as a list of sorted blocks.
_Positions = list[list[int]]


def _repeated_ngram_positions(
    word_ids: np.ndarray, text_ids: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return the positions covered by n-grams that repeat within a text. Hash collisions only add false positives."""
    hashes = arrays.hash_ngrams(
        arrays.mix64((text_ids << 32 | word_ids).view(np.uint64)), ngram_size
    )
    order = np.argsort(hashes)
    duplicates = np.flatnonzero(np.diff(hashes[order]) == 0)
    covered_until = np.zeros(len(word_ids), np.int64)
    for starts in (order[duplicates], order[duplicates + 1]):
        covered_until[starts] = starts + ngram_size
    return np.flatnonzero(
        np.maximum.accumulate(covered_until) > np.arange(len(word_ids))
    )


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and LCP array by prefix doubling. The last symbol must be unique."""
    size = len(symbols)
    ranks = [np.unique(symbols, return_inverse=True)[1].astype(np.int32)]
    while ranks[-1].max() < size - 1:
        pairs = ranks[-1].astype(np.int64) * size + np.roll(
            ranks[-1], -(2 ** (len(ranks) - 1))
        )
        ranks.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))
    suffix_array = np.argsort(ranks.pop())
    lcp = np.zeros(size - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (
            rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]
        ) * 2**level
    return suffix_array, lcp


def _merge_positions(
    blocks: _Positions, other_blocks: _Positions
) -> Iterator[tuple[int, int]]:
    """Merge ``other_blocks`` into ``blocks``, yielding the adjacent pairs that have one position from each set."""
    previous = None
    for position, next_position in pairwise(chain(*other_blocks, [inf])):
        index = bisect(blocks, position, 1, key=itemgetter(0)) - 1
        block = blocks[index]
        offset = bisect(block, position)
        if offset and block[offset - 1] != previous:
            yield block[offset - 1], position
        successor = (
            block[offset]
            if offset < len(block)
            else blocks[index + 1][0] if index + 1 < len(blocks) else inf
        )
        if successor < next_position:
            yield position, successor
        block.insert(offset, position)
        if len(block) > 2 * _BLOCK:
            blocks[index : index + 1] = block[:_BLOCK], block[_BLOCK:]
        previous = position


def _iter_periodic_runs(
    symbols: np.ndarray, min_lcp: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, length, period)`` for each run of at least two periods with ``length - period >= min_lcp``."""
    suffix_array, lcp = build_suffix_array(symbols)
    edges = np.argsort(-lcp)[: np.count_nonzero(lcp >= min_lcp)]
    text = symbols.tolist()
    parent = list(range(len(symbols)))
    sizes = [1] * len(symbols)
    components: dict[int, _Positions] = {}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for u, v, edge_lcp in zip(
        suffix_array[edges].tolist(),
        suffix_array[edges + 1].tolist(),
        lcp[edges].tolist(),
    ):
        large, small = find_root(u), find_root(v)
        if sizes[large] < sizes[small]:
            large, small = small, large
        parent[small] = large
        sizes[large] += sizes[small]
        for left, right in _merge_positions(
            components.setdefault(large, [[large]]), components.pop(small, [[small]])
        ):
            # Every position before a run's last two periods passes the distance check. Report only the first.
            if right - left <= edge_lcp and text[left - 1] != text[right - 1]:
                yield left, right - left + edge_lcp, right - left


def _find_long_runs(
    word_ids: np.ndarray, offsets: np.ndarray, min_length: int, min_repeats: int
) -> np.ndarray:
    """Return the starts, lengths and periods of qualifying runs in concatenated texts, sorted by start and period.

    A qualifying run matches itself, shifted by one period, for a known minimum number of words. The suffix array
    therefore only needs to cover repeated segments of at least that length.
    """
    min_lcp = max(min_length - min_length // min_repeats, min_repeats - 1)
    text_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    positions = _repeated_ngram_positions(word_ids, text_ids, min_lcp)
    # Give each segment its own alphabet and terminate it with a unique sentinel.
    segment_ids = positions - np.arange(len(positions)) + text_ids[positions]
    ends = np.append(arrays.run_starts(segment_ids)[1:], len(positions))
    symbols = np.insert(
        segment_ids << 32 | word_ids[positions], ends, -1 - np.arange(len(ends))
    )
    runs = np.array(sorted(_iter_periodic_runs(symbols, min_lcp)), np.int64).reshape(
        -1, 3
    )
    runs[:, 0] = np.insert(positions, ends, 0)[runs[:, 0]]
    return runs[runs[:, 1] >= np.maximum(min_length, min_repeats * runs[:, 2])].T


def _detect_and_collapse_runs(
    min_length: int, min_repeats: int, texts: pa.Array
) -> pa.Array:
    words, offsets = arrays.split_words(texts)
    start, length, period = _find_long_runs(
        words.dictionary_encode().indices.to_numpy(), offsets, min_length, min_repeats
    )
    start_counts, end_counts = (
        np.bincount(start + shift, minlength=len(words) + 1)
        for shift in (period, length)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    kept_words = arrays.to_list_array(
        words.filter(keep_mask), arrays.lengths_to_offsets(keep_mask)[offsets]
    )
    run_offsets = np.searchsorted(start, offsets)
    relative_start = start - np.repeat(offsets[:-1], np.diff(run_offsets))
    runs = arrays.to_list_array(
        pa.StructArray.from_arrays([relative_start, length, period], _RUN_FIELDS),
        run_offsets,
    )
    collapsed = pc.binary_join(kept_words, b" ").view(pa.string())
    return pa.StructArray.from_arrays(
        [np.diff(offsets), runs, collapsed], ["n_words", "runs", "collapsed"]
    )


def find_runs(docs: DataFrame, min_length: int = 24, min_repeats: int = 3) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed``, the text with each run reduced to a single period.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic span of at least
    ``min_length`` words and at least ``min_repeats`` times its smallest period. Each has a zero-based ``start``, a
    ``length`` and a ``period``. Runs may overlap or nest, and are sorted by start, then period. The collapsed text
    drops every word that a run covers after its first period, and joins the rest with single spaces.

    Null or blank text yields no words, no runs and an empty collapsed text. Rows are processed independently, so
    duplicates get the same result and ids are ignored. Other columns are preserved unless an output column shares
    their name.
    """
    if min_length < 2 or min_repeats < 2:
        raise ValueError("A run must have at least two words and two periods.")
    runs_udf = arrays.sliced_udf(
        lambda: partial(_detect_and_collapse_runs, min_length, min_repeats),
        _RESULT_SCHEMA,
    )
    return docs.withColumn("runs", runs_udf("text")).withColumns(
        {name: col("runs")[name] for name in ("n_words", "runs", "collapsed")}
    )
