"""Fragment-based encoding: split texts at boundaries that no token can span and encode each distinct fragment once."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from feedtrace.llm.batches import concat_binary, pack_binary, unpack_binary

# Per-worker cache limits, about 120 MB in total. Longer fragments are re-encoded in every slice that contains them.
_CACHED_FRAGMENTS = 650_000
_CACHED_FRAGMENT_BYTES = 32

# The character that represents a space in SentencePiece vocabularies.
SPACE_MARK = "▁"


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def byte_pairs(data: np.ndarray) -> np.ndarray:
    """Pack each byte and its predecessor (zero for the first byte) into a 16-bit integer."""
    pairs = data.astype(np.uint16)
    pairs[1:] |= pairs[:-1] << 8
    return pairs


def _build_whitespace_end_mask() -> np.ndarray:
    """Build a mask of the byte pairs that can end a whitespace character or ``SPACE_MARK``."""
    mask = np.zeros((256, 256), bool)
    for char in [SPACE_MARK, *filter(str.isspace, map(chr, range(0x3001)))]:
        *leading, last = char.encode()
        mask[leading[-1] if leading else slice(None), last] = True
    return mask.ravel()


_WHITESPACE_END_MASK = _build_whitespace_end_mask()


@dataclass(frozen=True)
class Fragments:
    """A flat array of text fragments and each text's offset into it."""

    values: pa.Array
    offsets: np.ndarray


def split_texts(texts: pa.Array, is_boundary: np.ndarray) -> Fragments:
    """Split texts between bytes ``a`` and ``b`` wherever ``is_boundary[a, b]`` is true, but never after whitespace.

    How tokenizers split whitespace depends on what follows it. Null or empty texts produce no fragments.
    """
    data, text_offsets = unpack_binary(texts)
    pairs = byte_pairs(data)
    is_split = np.append(is_boundary.ravel().take(pairs), True)
    is_split[1:] &= ~_WHITESPACE_END_MASK.take(pairs)
    is_split[text_offsets] = True
    split_offsets = np.flatnonzero(is_split)
    return Fragments(
        pack_binary(data, split_offsets), np.searchsorted(split_offsets, text_offsets)
    )


class FragmentEncoder:
    """Concatenates the packed ids of each text's fragments, calling ``encode_fn`` only for cache misses.

    The cache holds up to ``capacity`` fragments in two generations. A hit promotes a fragment to the recent generation,
    and new entries evict from the older one, so the cache adapts when the corpus changes language or source.
    """

    def __init__(
        self,
        encode_fn: Callable[[list[bytes]], list[bytes]],
        capacity: int = _CACHED_FRAGMENTS,
    ):
        self._encode, self._capacity = encode_fn, capacity
        self._recent: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def _recall(self, fragment: bytes) -> bytes | None:
        if (ids := self._older.pop(fragment, None)) is not None:
            self._recent[fragment] = ids
        return ids

    def _learn(self, fragment: bytes, ids: bytes) -> None:
        if len(self._recent) >= self._capacity:
            self._older, self._recent = self._recent, {}
        if len(self._recent) + len(self._older) >= self._capacity:
            self._older.popitem()
        self._recent[fragment] = ids

    def __call__(self, fragments: Fragments) -> pa.Array:
        dict_encoded = fragments.values.dictionary_encode()
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed_ids = list(map(self._recent.get, distinct))
        if self._older:
            packed_ids = [
                self._recall(fragment) if ids is None else ids
                for fragment, ids in zip(distinct, packed_ids)
            ]
        cache_misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        for i, ids in zip(
            cache_misses, self._encode([distinct[i] for i in cache_misses]), strict=True
        ):
            packed_ids[i] = ids
            if len(distinct[i]) <= _CACHED_FRAGMENT_BYTES:
                self._learn(distinct[i], ids)
        return concat_binary(
            pa.array(packed_ids, pa.binary()).take(dict_encoded.indices),
            fragments.offsets,
        )
