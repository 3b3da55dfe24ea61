"""Arrow and NumPy helpers for executor-side code. Texts are processed in small slices to bound task memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2**20

_Rows = TypeVar("_Rows", pa.Array, pa.RecordBatch)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_slices(
    rows: _Rows, values: pa.Array, size: int = SLICE_BYTES, row_cost: int = 16
) -> Iterator[_Rows]:
    """Yield slices of ``rows`` of about ``size`` bytes, counting their ``values`` plus ``row_cost`` bytes per row."""
    row_sizes = (
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + row_cost
    )
    for start, end in pairwise(
        [*run_starts(lengths_to_offsets(row_sizes)[:-1] // size), len(row_sizes)]
    ):
        yield rows.slice(start, end - start)


def sliced_udf(
    transform_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    **slice_options: int,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that calls ``transform_factory`` once per task and applies the transform to each slice."""

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for values in batches:
            transform = transform or transform_factory()
            yield from map(transform, iter_slices(values, values, **slice_options))

    return arrow_udf(transform_batches, return_type)


def unpack_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose values hold the ``items`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer((offsets * items.itemsize).astype(np.int32)),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_binary(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by concatenating the ``parts`` between consecutive offsets."""
    data, part_offsets = unpack_binary(parts)
    return pack_binary(data, part_offsets[offsets])


def to_list_array(items: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array whose values hold the ``items`` between consecutive offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), items)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace. Return a flat array of words and each text's offset into it."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten().cast(pa.binary())
    is_word = pc.binary_length(tokens).to_numpy() > 0
    return (
        tokens.filter(is_word),
        lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    dict_encoded = words.dictionary_encode()
    distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[dict_encoded.indices.to_numpy()]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to uint64 values, so that every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a hash of every window of ``ngram_size`` consecutive words."""
    n_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    hashes = np.zeros(n_ngrams, np.uint64)
    for shift in range(ngram_size):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += word_hashes[shift : shift + n_ngrams]
    return mix64(hashes)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
