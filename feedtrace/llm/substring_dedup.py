"""Cross-document substring deduplication with a count-min sketch prefilter.

A window is a sequence of consecutive words. The first pass builds a sketch of each partition's windows and merges the
sketches, which can only overestimate a window's frequency. The second pass groups just the estimated duplicates by a
128-bit digest of their words, so no duplicate is missed and the unique majority of the corpus is never grouped.

Two design choices let the sketch scale. First, a window is keyed by its anchor, the minimum hash of its shorter
n-grams. Equal windows have equal anchors and adjacent windows usually share one, so a single update covers a run of
about a third of the window length. Second, all counters for an anchor are in one block, so the sketch is a table of
blocks that grows with the corpus and is queried with a join, never collected or broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    col,
    collect_set,
    expr,
    lit,
    shiftright,
    struct,
)

from feedtrace.llm import batches as arrays
from feedtrace.llm.frames import DOCUMENT_KEY, join_on_document_key, select_keyed_texts
from feedtrace.operators.skew import lookup_join
from feedtrace.workspace import Snapshot, materialize, stored_result

# Rows per block, each with 64 counters that saturate at 2. An anchor's low bits select one counter per row.
_SKETCH_DEPTH = 3
_SLOT_BITS = 6
_BLOCK_COUNTERS = _SKETCH_DEPTH << _SLOT_BITS
# Number of blocks that a task merges at a time.
_SHARD_BLOCKS = 2**14
# Flush a partition's sketch after this many batches to bound memory usage.
_BATCHES_PER_SKETCH = 32

_DIGEST_COLUMNS = ["high", "low"]
_CLEANED_SCHEMA = "doc_id long, n_words long, n_removed long, text string, removed array<struct<start: long, end: long>>"


def _sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _digest_spans(
    words: pa.Array, starts: np.ndarray, lengths: np.ndarray | int
) -> dict[str, np.ndarray]:
    """Hash ``lengths`` words from each start and return the ``high`` and ``low`` halves of the 128-bit digests."""
    data, byte_offsets = arrays.unpack_binary(
        pc.binary_join_element_wise(words, b"", b" ")
    )
    text = data.tobytes()
    spans = zip(
        byte_offsets[starts].tolist(),
        byte_offsets[starts + lengths].tolist(),
        strict=True,
    )
    halves = np.frombuffer(
        b"".join([xxhash.xxh3_128_digest(text[start:end]) for start, end in spans]),
        "<i8",
    )
    return {"high": halves[0::2], "low": halves[1::2]}


def _anchor_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return each run of windows sharing an ``anchor``, with its digest, ``start`` word index and window ``count``."""
    ngram_size = max(window // 3, 1)

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in arrays.iter_slices(batch, batch["text"]):
                words, offsets = arrays.split_words(rows["text"])
                n_windows = np.maximum(np.diff(offsets) - window + 1, 0)
                row_indices, window_starts = np.repeat(
                    np.arange(len(rows)), n_windows
                ), arrays.concat_ranges(offsets[:-1], n_windows)
                anchors = _sliding_minimum(
                    arrays.hash_ngrams(arrays.hash_words(words), ngram_size),
                    window - ngram_size + 1,
                )[window_starts]
                run_starts = np.union1d(
                    arrays.run_starts(anchors), arrays.run_starts(row_indices)
                )
                run_lengths = np.diff(run_starts, append=len(anchors))
                runs = {
                    "anchor": (arrays.mix64(anchors[run_starts]) >> 1).astype(np.int64),
                    "start": (
                        window_starts[run_starts] - offsets[row_indices[run_starts]]
                    ).astype(np.int32),
                    "count": run_lengths.astype(np.int32),
                    **_digest_spans(
                        words, window_starts[run_starts], run_lengths + window - 1
                    ),
                }
                yield pa.record_batch(
                    {
                        name: rows[name].take(row_indices[run_starts])
                        for name in DOCUMENT_KEY
                    }
                    | runs
                )

    return texts.mapInArrow(
        find_runs,
        "doc_id long, text_hash long, anchor long, start int, count int, high long, low long",
    )


def _build_count_min_sketch(anchors: DataFrame, n_blocks: int) -> DataFrame:
    """Build the merged sketch. Each ``block`` has one bitmask per sketch row, marking the counters that reached 2."""

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while anchor_chunks := [
            batch["anchor"].to_numpy() for batch in islice(batches, _BATCHES_PER_SKETCH)
        ]:
            anchor = np.concatenate(anchor_chunks)[:, None]
            row = np.arange(_SKETCH_DEPTH)
            block = (anchor >> _SKETCH_DEPTH * _SLOT_BITS) % n_blocks
            slot = (anchor >> row * _SLOT_BITS) % 2**_SLOT_BITS
            counter_indices, counts = np.unique(
                block * _BLOCK_COUNTERS + (row << _SLOT_BITS) + slot, return_counts=True
            )
            shards, local_indices = np.divmod(
                counter_indices, _SHARD_BLOCKS * _BLOCK_COUNTERS
            )
            offsets = np.append(arrays.run_starts(shards), len(shards))
            yield pa.record_batch(
                {
                    "shard": shards[offsets[:-1]],
                    "places": arrays.pack_binary(local_indices.astype("<u4"), offsets),
                    "counts": arrays.pack_binary(
                        np.minimum(counts, 2).astype(np.uint8), offsets
                    ),
                }
            )

    def merge_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(_SHARD_BLOCKS * _BLOCK_COUNTERS, np.uint32)
        for batch in batches:
            local_indices = arrays.unpack_binary(batch["places"])[0].view("<u4")
            counts = arrays.unpack_binary(batch["counts"])[0]
            np.add.at(counters, local_indices, counts.astype(np.uint32))
        masks = (
            np.packbits(counters >= 2, bitorder="little")
            .view("<i8")
            .reshape(-1, _SKETCH_DEPTH)
        )
        active_blocks = np.flatnonzero(masks.all(axis=1))
        repeated = arrays.to_list_array(
            masks[active_blocks].ravel(),
            np.arange(len(active_blocks) + 1) * _SKETCH_DEPTH,
        )
        yield pa.record_batch(
            {
                "block": key[0].as_py() * _SHARD_BLOCKS + active_blocks,
                "repeated": repeated,
            }
        )

    partial_sketches = anchors.select("anchor").mapInArrow(
        sketch_partition, "shard long, places binary, counts binary"
    )
    return partial_sketches.groupBy("shard").applyInArrow(
        merge_shard, "block long, repeated array<long>"
    )


@stored_result
def estimated_repeats(
    texts: DataFrame, window: int, anchors_per_block: int
) -> DataFrame:
    """Return the window runs with an estimated count of at least 2, along with their digests."""
    runs = Snapshot(_anchor_runs(texts, window))
    n_blocks = runs.count // anchors_per_block + 1
    runs_with_block = runs.rows.withColumn(
        "block", shiftright("anchor", _SKETCH_DEPTH * _SLOT_BITS) % n_blocks
    )
    candidates = lookup_join(
        runs_with_block, _build_count_min_sketch(runs.rows, n_blocks), ["block"]
    )
    for row in range(_SKETCH_DEPTH):
        slot = (shiftright("anchor", row * _SLOT_BITS) % 2**_SLOT_BITS).cast("int")
        candidates = candidates.filter(bit_get(col("repeated")[row], slot) == 1)
    return candidates.select(*DOCUMENT_KEY, "start", "count", *_DIGEST_COLUMNS)


def _expand_runs(runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and start position of every window in each row's list of runs."""
    run_starts, run_lengths = (field.to_numpy() for field in runs.flatten().flatten())
    row_indices = np.repeat(np.arange(len(runs)), runs.value_lengths().fill_null(0))
    return np.repeat(row_indices, run_lengths), arrays.concat_ranges(
        run_starts, run_lengths
    )


def _explode_windows(candidates: DataFrame, window: int) -> DataFrame:
    """Explode ``runs`` into one row per window, with the digest of its words."""

    def digest_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in arrays.iter_slices(batch, batch["text"]):
                (words, offsets), (row_indices, starts) = arrays.split_words(
                    rows["text"]
                ), _expand_runs(rows["runs"])
                windows = {
                    "start": starts.astype(np.int32),
                    **_digest_spans(words, offsets[row_indices] + starts, window),
                }
                yield pa.record_batch(
                    {name: rows[name].take(row_indices) for name in DOCUMENT_KEY}
                    | windows
                )

    return candidates.mapInArrow(
        digest_windows, "doc_id long, text_hash long, start int, high long, low long"
    )


def _shared_digests(digests: DataFrame) -> DataFrame:
    """Return the digests that occur in multiple documents, with the smallest document id as ``first_id``."""
    id_ranges = digests.groupBy(*_DIGEST_COLUMNS).agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    return materialize(id_ranges.filter("first_id < last_id").drop("last_id"))


def _group_runs_by_document(runs: DataFrame) -> DataFrame:
    return runs.groupBy(*DOCUMENT_KEY).agg(
        collect_set(struct("start", "count")).alias("runs")
    )


@stored_result
def _repeated_windows(
    texts: DataFrame, window: int, anchors_per_block: int
) -> DataFrame:
    """Return, per document key, the ``runs`` of windows that also occur in a document with a smaller id.

    Whole runs are grouped first, which resolves most of each duplicate. However often a passage occurs, only its first
    occurrence and the boundaries of the others need to be grouped window by window.
    """
    runs = estimated_repeats(texts, window, anchors_per_block)
    runs = materialize(
        runs.join(_shared_digests(runs), _DIGEST_COLUMNS, "left").drop(*_DIGEST_COLUMNS)
    )
    is_duplicate = expr("first_id < doc_id").eqNullSafe(True)
    windows = materialize(
        _explode_windows(
            texts.join(
                _group_runs_by_document(runs.filter(~is_duplicate)), DOCUMENT_KEY
            ),
            window,
        )
    )
    single_window_runs = (
        windows.join(_shared_digests(windows), _DIGEST_COLUMNS)
        .drop(*_DIGEST_COLUMNS)
        .withColumn("count", lit(1))
    )
    return _group_runs_by_document(
        runs.unionByName(single_window_runs).filter(is_duplicate)
    )


def _remove_windows(rows: pa.RecordBatch, window: int) -> pa.RecordBatch:
    (words, offsets), (row_indices, relative_starts) = arrays.split_words(
        rows["text"]
    ), _expand_runs(rows["runs"])
    starts = np.sort(offsets[row_indices] + relative_starts)
    is_span_start = (np.diff(starts, prepend=0) > window) | (
        np.diff(row_indices, prepend=-1) > 0
    )
    span_starts = starts[is_span_start]
    span_ends = starts[np.roll(is_span_start, -1)] + window
    row_indices = row_indices[is_span_start]
    keep_mask = np.ones(len(words), bool)
    keep_mask[arrays.concat_ranges(span_starts, span_ends - span_starts)] = False
    output_offsets = arrays.lengths_to_offsets(keep_mask)[offsets]
    spans = pa.StructArray.from_arrays(
        [span_starts - offsets[row_indices], span_ends - offsets[row_indices]],
        ["start", "end"],
    )
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"],
            "n_words": np.diff(offsets),
            "n_removed": np.diff(offsets) - np.diff(output_offsets),
            "text": pc.binary_join(
                arrays.to_list_array(words.filter(keep_mask), output_offsets), b" "
            ).view(pa.string()),
            "removed": arrays.to_list_array(
                spans, np.searchsorted(row_indices, np.arange(len(rows) + 1))
            ),
        }
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, anchors_per_block: int = 12
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``text`` (the remaining words joined by single spaces) and
    ``removed`` (zero-based, end-exclusive word spans) for each row. Words are split on ASCII whitespace, and windows
    are matched against the original input. ``anchors_per_block`` trades sketch size against extra work from false
    positives and doesn't affect the result.

    Null text is treated as empty. Duplicates within a document are retained. Rows that share an id aren't deduplicated
    against each other, and a row with a null id neither has words removed nor causes removals from other rows.
    """
    if window < 1 or anchors_per_block < 1:
        raise ValueError("The window and the anchors per block must be at least 1.")

    def remove_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _remove_windows(rows, window)
            for batch in batches
            for rows in arrays.iter_slices(batch, batch["text"])
        )

    texts = docs.select(col("doc_id").cast("long"), "text")
    return join_on_document_key(
        texts, _repeated_windows(select_keyed_texts(texts), window, anchors_per_block)
    ).mapInArrow(remove_duplicates, _CLEANED_SCHEMA)
