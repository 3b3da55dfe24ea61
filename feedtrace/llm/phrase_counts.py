"""Exact frequent phrase counting with Toivonen's sampling algorithm (1996).

Mining a sample at a lowered threshold gives a set of candidate phrases, the proposal. Its negative border consists of
the non-candidates whose two longest subphrases are both candidates, and includes every non-candidate unigram. One full
pass counts the candidates and the border, and nothing else is shuffled. If no border phrase is frequent, no phrase
beyond the border can be. Otherwise the missed phrases become candidates and another pass counts the new border, until
there are no more misses. Any uncounted phrase contains a missed phrase, so later passes read only the pieces of text
that contain one.

Candidates are broadcast as size-limited Bloom filters. A false positive only adds a candidate, so saturated filters
increase the number of phrases counted without changing the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_count,
    rtrim,
)

from feedtrace.llm import batches as arrays
from feedtrace.llm.bundled_counts import BUNDLE_SCHEMA, build_bundles, sum_bundles
from feedtrace.workspace import Snapshot, materialize, stored_result

# Phrases never span a piece delimiter. Both delimiters and blanks end a word.
_PIECE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_BLANKS = b" \t"
_SPACE, _LINE_FEED = b" \n"
_NORMALISATION_TABLE = bytes.maketrans(
    _PIECE_DELIMITERS + _BLANKS, b"\n" * len(_PIECE_DELIMITERS) + b" " * len(_BLANKS)
).lower()

_PHRASES_PER_CELL = 4
_BITS_PER_PHRASE = 5

# Bloom filters with 64-bit cells. A phrase is a candidate if any filter matches it and its subphrases are candidates.
_CandidateFilters = Sequence[Broadcast]


def _bits(hashes: np.ndarray) -> np.ndarray:
    """Return each phrase's bit mask within its Bloom filter cell."""
    return reduce(
        np.bitwise_or,
        (np.uint64(1) << (hashes >> 6 * n & 63) for n in range(_BITS_PER_PHRASE)),
    )


def _bloom_cell_index(hashes: np.ndarray, n_cells: int) -> np.ndarray:
    return ((hashes >> 32) * n_cells >> 32).astype(np.int32)


class _WordBatch:
    """The words from a batch of texts in one language, stored contiguously with a space after each."""

    def __init__(self, lang: str, texts: pa.Array):
        data, _ = arrays.unpack_binary(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        )
        data = np.frombuffer(bytearray(data).translate(_NORMALISATION_TABLE), np.uint8)
        keep_mask = (data != _SPACE) & (data != _LINE_FEED)
        starts, ends = (
            np.flatnonzero(np.diff(keep_mask, prepend=False)).reshape(-1, 2).T
        )
        self.lang = lang
        self.piece_no = np.cumsum(data == _LINE_FEED, dtype=np.int32)[starts]
        data[ends], keep_mask[ends] = _SPACE, True
        self.words = arrays.pack_binary(
            data[keep_mask], arrays.lengths_to_offsets(ends - starts + 1)
        )
        self._hashes = arrays.hash_words(self.words) ^ np.uint64(
            xxhash.xxh3_64_intdigest(lang.encode())
        )

    def hashes(self, starts: np.ndarray, size: int) -> np.ndarray:
        return reduce(
            lambda acc, x: arrays.mix64(acc) + x,
            (self._hashes[starts + n] for n in range(size)),
        )

    def phrases(self, starts: np.ndarray, size: int) -> pa.Array:
        words = self.words.take((starts[:, None] + np.arange(size)).ravel())
        return arrays.concat_binary(words, np.arange(len(starts) + 1) * size).view(
            pa.string()
        )

    def distinct(
        self, starts: np.ndarray, size: int
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct phrases at ``starts``, with their counts and hashes."""
        encoded = self.phrases(starts, size).dictionary_encode()
        indices = encoded.indices.to_numpy()
        hashes = np.empty(len(encoded.dictionary), np.uint64)
        hashes[indices] = self.hashes(starts, size)
        return encoded.dictionary, np.bincount(indices), hashes

    def among(
        self, filters: _CandidateFilters, starts: np.ndarray, size: int
    ) -> np.ndarray:
        """Return the ``starts`` whose phrase matches at least one Bloom filter."""
        hashes = self.hashes(starts, size)
        masks = _bits(hashes)
        hits = (
            bloom.value[_bloom_cell_index(hashes, len(bloom.value))] & masks == masks
            for bloom in filters
        )
        return starts[reduce(np.logical_or, hits)]

    def up_to_border(
        self, proposal: _CandidateFilters | None, max_words: int
    ) -> list[np.ndarray]:
        """Return the starts of candidate and border phrases for each size from 1. ``None`` selects all phrases."""
        starts_by_size = [np.arange(len(self.words))]
        for size in range(1, max_words):
            candidates = (
                starts_by_size[-1]
                if proposal is None
                else self.among(proposal, starts_by_size[-1], size)
            )
            starts = candidates[:-1][np.diff(candidates) == 1]
            starts_by_size.append(
                starts[self.piece_no[starts] == self.piece_no[starts + size]]
            )
        return starts_by_size


def _map_words(
    texts: DataFrame, func: Callable[[_WordBatch], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each single-language slice of ``lang, text`` rows and prepend ``lang`` to its output."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                lang_texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for text_slice in arrays.iter_slices(lang_texts, lang_texts):
                    for output in map(
                        pa.record_batch, func(_WordBatch(lang.as_py(), text_slice))
                    ):
                        yield output.add_column(0, "lang", pa.repeat(lang, len(output)))

    return texts.select("lang", "text").mapInArrow(
        map_batches, f"lang string, {schema}"
    )


def _count(
    texts: DataFrame, proposal: _CandidateFilters | None, max_words: int, min_count: int
) -> Snapshot:
    """Count frequent candidate and border phrases, skipping those covered before the last filter was added."""
    previous_filters = proposal and proposal[:-1]

    def count_batch(words: _WordBatch) -> Iterator[dict]:
        pending, totals = words.up_to_border(proposal, max_words), []
        if previous_filters:
            counted = words.up_to_border(previous_filters, max_words)
            pending = [
                np.setdiff1d(*starts, assume_unique=True)
                for starts in zip(pending, counted)
            ]
        else:
            totals.append((pa.array([""]), [len(words.words)], np.zeros(1, np.uint64)))
        phrases, counts, hashes = zip(
            *totals,
            *(words.distinct(starts, size) for size, starts in enumerate(pending, 1)),
        )
        yield build_bundles(
            pa.concat_arrays(phrases), np.concatenate(counts), np.concatenate(hashes)
        )

    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    frequent = sum_bundles(
        _map_words(texts, count_batch, BUNDLE_SCHEMA), n_bytes, min_count
    )
    return Snapshot(frequent.withColumn("size", regexp_count("text", lit(" "))))


def _piece_starts_by_size(words: _WordBatch) -> Iterator[tuple[np.ndarray, int]]:
    """Group piece start positions by piece size. In a phrase table, each phrase is a single piece."""
    starts = arrays.run_starts(words.piece_no)
    sizes = np.diff(starts, append=len(words.words))
    return ((starts[sizes == size], size) for size in np.unique(sizes))


def _build_bloom_filter(phrases: Snapshot, max_bytes: int) -> Broadcast:
    """Build a Bloom filter of ``phrases`` on the executors and broadcast it. Only its cells are collected."""
    n_cells = min(phrases.count // _PHRASES_PER_CELL + 1, max_bytes // 8)

    def compute_masks(words: _WordBatch) -> Iterator[dict]:
        for starts, size in _piece_starts_by_size(words):
            hashes = words.hashes(starts, size)
            yield {
                "cell": _bloom_cell_index(hashes, n_cells),
                "bits": _bits(hashes).view(np.int64),
            }

    cell_masks = (
        _map_words(phrases.rows, compute_masks, "cell int, bits long")
        .groupBy("cell")
        .agg(bit_or("bits"))
        .toArrow()
    )
    cells = np.zeros(n_cells, np.int64)
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    return phrases.rows.sparkSession.sparkContext.broadcast(cells.view(np.uint64))


def _find_missed_phrases(
    frequent: DataFrame, proposal: _CandidateFilters, max_words: int
) -> Snapshot:
    """Return the frequent phrases that were not candidates and are short enough to be part of longer ones."""

    def select_missed(words: _WordBatch) -> Iterator[dict]:
        for starts, size in _piece_starts_by_size(words):
            yield {
                "text": words.phrases(
                    np.setdiff1d(starts, words.among(proposal, starts, size)), size
                )
            }

    return Snapshot(
        _map_words(
            frequent.filter(col("size") < max_words), select_missed, "text string"
        )
    )


def _find_pieces_containing(
    missed_filter: Broadcast,
    texts: DataFrame,
    proposal: _CandidateFilters,
    max_words: int,
) -> DataFrame:
    """Return all pieces, including duplicates, that contain a phrase matching ``missed_filter``."""

    def select_pieces(words: _WordBatch) -> Iterator[dict]:
        counted = enumerate(words.up_to_border(proposal, max_words - 1), 1)
        hits = np.concatenate(
            [words.among([missed_filter], starts, size) for size, starts in counted]
        )
        starts = arrays.run_starts(words.piece_no)
        pieces = arrays.concat_binary(words.words, np.append(starts, len(words.words)))
        yield {
            "text": pieces.filter(
                np.isin(words.piece_no[starts], words.piece_no[hits])
            ).view(pa.string())
        }

    return materialize(_map_words(texts, select_pieces, "text string"))


@stored_result
def frequent_phrases(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    sample_share: float = 0.1,
    filter_bytes: int = 2**25,
) -> DataFrame:
    """Return the phrases of up to ``max_words`` words that occur at least ``min_count`` times in a language.

    The output columns are ``lang``, ``phrase``, ``size`` and ``count``. ASCII letters are lowercased, texts are split
    into pieces on line breaks and ``.,;:!?``, and pieces into words on spaces and tabs. Phrases never span pieces, and
    overlapping occurrences all count. The empty phrase, of size 0, holds the total word count. ``sample_share`` and
    ``filter_bytes``, the size limit for each of at most ``max_words`` broadcast filters, affect only performance.

    A null ``lang`` becomes ``und``, null text is treated as empty, and rows are not deduplicated. No other column
    is read.
    """
    if min(min_count, max_words) < 1 or not 0 <= sample_share <= 1 or filter_bytes < 8:
        raise ValueError(
            "The count and size must be positive, the share from 0 to 1, and a filter 8 bytes or more."
        )
    lang = make_valid_utf8(coalesce(col("lang").cast("string"), lit("und")))
    texts = docs.select(lang.alias("lang"), "text").filter("text IS NOT NULL")
    sample = texts.sample(float(sample_share), seed=0)
    sample_min_count = max(int(0.8 * sample_share * min_count), 2)
    proposal = [
        _build_bloom_filter(
            _count(sample, None, max_words, sample_min_count), filter_bytes
        )
    ]
    results = [_count(texts, proposal, max_words, min_count).rows]
    while (
        missed_phrases := _find_missed_phrases(results[-1], proposal, max_words)
    ).count:
        missed_filter = _build_bloom_filter(missed_phrases, filter_bytes)
        texts = _find_pieces_containing(missed_filter, texts, proposal, max_words)
        proposal = [*proposal, missed_filter]
        results.append(_count(texts, proposal, max_words, min_count).rows)
    for bloom in proposal:
        bloom.unpersist()
    return reduce(DataFrame.union, results).select(
        "lang", rtrim("text").alias("phrase"), "size", "count"
    )
