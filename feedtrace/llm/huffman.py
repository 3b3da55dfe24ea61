"""Canonical length-limited Huffman coding of token ids, in independently decodable blocks."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from feedtrace.llm.batches import lengths_to_offsets, run_starts

# A code plus its bit offset within its first byte must fit in 32 bits.
MAX_CODE_BITS = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` for ``counts`` using package-merge. Unused ids get 0."""
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"Codes of {max_bits} bits can't be used for {len(used_ids)} ids; the most is {MAX_CODE_BITS}."
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    levels, packages = [], np.zeros(0, np.int64)
    for _ in range(max_bits):
        weights = np.concatenate([counts[used_ids], packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(used_ids))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, 1)
    for is_leaf in reversed(levels):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class CanonicalCode:
    """Canonical Huffman code built from code lengths. Codes are assigned in ascending order of length, then id."""

    def __init__(self, lengths: np.ndarray):
        self._lengths = lengths
        self._bits = int(lengths.max(initial=1))
        self._ordered_ids = np.argsort(lengths, kind="stable")[
            np.count_nonzero(lengths == 0) :
        ]
        self._spans = 1 << (self._bits - lengths[self._ordered_ids].astype(np.int64))
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        self._left_aligned[self._ordered_ids] = lengths_to_offsets(self._spans)[
            :-1
        ].astype(np.uint64) << (64 - self._bits)

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table that maps each lookahead bit pattern to the id whose code is its prefix."""
        return np.repeat(self._ordered_ids.astype("<u4"), self._spans)

    def encode(self, ids: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Encode ``ids`` as an MSB-first bitstream. Return the stream and the starting bit offset of each block."""
        offsets = lengths_to_offsets(self._lengths.take(ids))
        starts = offsets[:-1].view(np.uint64)
        # A code starts in every 32-bit word except possibly the last; overflow bits carry into the next word.
        packed = np.bitwise_or.reduceat(
            self._left_aligned.take(ids) >> (starts & 31), run_starts(starts >> 5)
        )
        words = np.append(packed >> 32, np.uint64(0))
        words[1:] |= packed & 0xFFFFFFFF
        return (
            words.astype(">u4").tobytes()[: (offsets[-1] + 7) // 8],
            offsets[:-1:block_size],
        )

    def decode(
        self, stream: bytes, block_offsets: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Decode all blocks in lockstep into one row of ids per block. Ids past the end of the stream are undefined."""
        windows = np.ndarray(
            len(stream) + 1, ">u4", stream + bytes(4), strides=(1,)
        ).astype(np.uint32)
        positions = block_offsets.astype(np.int64)
        ids = np.empty((block_size, len(positions)), "<u4")
        for step_ids in ids:
            lookahead = windows.take(positions >> 3, mode="clip") << (
                positions & 7
            ).astype(np.uint32)
            self._table.take(lookahead >> (32 - self._bits), out=step_ids, mode="clip")
            positions += self._lengths.take(step_ids)
        return ids.T
