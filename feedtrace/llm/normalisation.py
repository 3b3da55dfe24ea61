"""SentencePiece text normalisation that tracks the source offset of each output byte."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from feedtrace.llm import batches as arrays
from feedtrace.llm.fragments import SPACE_MARK

# Text terminator. This byte never occurs in UTF-8, so no rule or piece can match across texts.
TEXT_END = 0xFF
# Placeholder for a character deleted by a rule, kept until the dummy prefix space has been aligned.
_DELETED = 0xFE
_SPACE = ord(" ")


def _starts_character(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


@dataclass(frozen=True)
class AlignedTexts:
    """Concatenated ``TEXT_END``-terminated texts. ``source`` maps each byte to its original character's offset."""

    data: np.ndarray
    source: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> AlignedTexts:
        data, offsets = arrays.unpack_binary(texts)
        data = np.insert(data, offsets[1:], TEXT_END)
        lengths = np.diff(offsets) + 1
        char_starts = np.maximum.accumulate(
            np.arange(len(data), dtype=np.int32) * _starts_character(data)
        )
        return cls(
            data,
            char_starts
            - np.repeat(
                arrays.lengths_to_offsets(lengths)[:-1].astype(np.int32), lengths
            ),
        )

    def offsets(self) -> np.ndarray:
        return np.append(0, np.flatnonzero(self.data == TEXT_END) + 1)

    def without(self, indices: np.ndarray) -> AlignedTexts:
        return (
            AlignedTexts(np.delete(self.data, indices), np.delete(self.source, indices))
            if len(indices)
            else self
        )

    def spliced(
        self, starts: np.ndarray, lengths: np.ndarray, replacements: pa.Array
    ) -> AlignedTexts:
        """Replace non-overlapping spans, aligning every replacement byte to the start of its span."""
        if not len(starts):
            return self
        new_data, offsets = arrays.unpack_binary(replacements)
        remaining = self.without(arrays.concat_ranges(starts, lengths))
        sizes = np.diff(offsets)
        indices = np.repeat(starts - arrays.lengths_to_offsets(lengths)[:-1], sizes)
        sources = np.repeat(self.source[starts], sizes)
        return AlignedTexts(
            np.insert(remaining.data, indices, new_data),
            np.insert(remaining.source, indices, sources),
        )


class CharacterMap:
    """Precompiled normalisation rules: a double-array trie of byte strings, then their null-terminated replacements."""

    # Bit masks for a trie unit: its label, its end-of-rule flag and, in a leaf, the replacement offset.
    _LABEL, _HAS_LEAF, _VALUE = 0x8000_00FF, 0x100, 0x7FFF_FFFF

    def __init__(self, charsmap: bytes):
        size = int.from_bytes(charsmap[:4], "little")
        self._units = np.frombuffer(charsmap, "<u4", size // 4, 4).astype(np.int64)
        self._children = np.arange(len(self._units)) ^ (
            self._units >> 10 << (self._units >> 6 & 8)
        )
        self._replacements = np.frombuffer(
            charsmap[4 + size :].replace(b"\0", bytes([_DELETED])), np.uint8
        )
        self._ends = np.flatnonzero(self._replacements == _DELETED)

    def _longest_matches(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and value of the longest rule matching at each byte, using a vectorised trie traversal."""
        lengths, values = np.zeros((2, len(data)), np.int64)
        starts = np.flatnonzero(_starts_character(data))
        children, depth = self._children[0], 0
        while len(starts):
            labels = data[starts + depth]
            nodes = children ^ labels
            is_match = (self._units[nodes] & self._LABEL == labels) & (
                labels != TEXT_END
            )
            starts = starts[is_match]
            nodes = nodes[is_match]
            depth = depth + 1
            children = self._children[nodes]
            is_rule = self._units[nodes] & self._HAS_LEAF != 0
            lengths[starts[is_rule]], values[starts[is_rule]] = (
                depth,
                self._units[children[is_rule]] & self._VALUE,
            )
        return lengths, values

    def apply(self, texts: AlignedTexts) -> AlignedTexts:
        """Apply the rules from left to right using greedy longest-prefix matching."""
        lengths, values = self._longest_matches(texts.data)
        matches = np.flatnonzero(lengths)
        selected = []
        last_end = 0
        for start, length in zip(matches.tolist(), lengths[matches].tolist()):
            if start >= last_end:
                selected.append(start)
                last_end = start + length
        starts = np.array(selected, np.int64)
        sizes = np.maximum(
            self._ends[np.searchsorted(self._ends, values[starts])] - values[starts], 1
        )
        replacements = arrays.pack_binary(
            self._replacements[arrays.concat_ranges(values[starts], sizes)],
            arrays.lengths_to_offsets(sizes),
        )
        return texts.spliced(starts, lengths[starts], replacements)


def _replace_with_spaces(
    texts: AlignedTexts, starts: np.ndarray, length: int
) -> AlignedTexts:
    return texts.spliced(
        starts, np.full(len(starts), length), pa.repeat(b" ", len(starts))
    )


def _collapse_spaces(texts: AlignedTexts, keep_first: bool = False) -> AlignedTexts:
    """Collapse consecutive spaces, and strip leading spaces unless ``keep_first`` is set."""
    follows_separator = np.isin(
        np.roll(texts.data, 1), [_SPACE] if keep_first else [_SPACE, TEXT_END]
    )
    return texts.without(np.flatnonzero((texts.data == _SPACE) & follows_separator))


def _strip_trailing_spaces(texts: AlignedTexts) -> AlignedTexts:
    """Strip trailing spaces and align each text's terminator to the first space removed."""
    ends = texts.offsets()[1:] - 1
    non_spaces = np.append(-1, np.flatnonzero(texts.data != _SPACE))
    new_ends = non_spaces[np.searchsorted(non_spaces, ends) - 1] + 1
    source = texts.source.copy()
    source[ends] = source[new_ends]
    return replace(texts, source=source).without(
        arrays.concat_ranges(new_ends, ends - new_ends)
    )


def _find_space_marks(data: np.ndarray) -> np.ndarray:
    first, *rest = SPACE_MARK.encode()
    starts = np.flatnonzero(data == first)
    for offset, byte in enumerate(rest, 1):
        starts = starts[data[starts + offset] == byte]
    return starts


@dataclass(frozen=True)
class Normaliser:
    """Applies a model's character ``rules``, optionally adding a dummy prefix space and removing extra spaces."""

    rules: CharacterMap | None
    adds_space: bool
    drops_spaces: bool

    def __call__(self, raw_texts: pa.Array) -> AlignedTexts:
        """Normalise valid UTF-8, treating null as empty. Space marks become spaces, as models treat them alike."""
        texts = AlignedTexts.of(raw_texts)
        if self.rules:
            texts = self.rules.apply(texts)
        if self.drops_spaces:
            texts = _collapse_spaces(texts)
        if self.adds_space:
            texts = _replace_with_spaces(
                texts,
                texts.offsets()[:-1][np.diff(arrays.unpack_binary(raw_texts)[1]) > 0],
                0,
            )
        texts = texts.without(np.flatnonzero(texts.data == _DELETED))
        if self.drops_spaces:
            texts = _collapse_spaces(texts, keep_first=self.adds_space)
        texts = _replace_with_spaces(
            texts, _find_space_marks(texts.data), len(SPACE_MARK.encode())
        )
        return _strip_trailing_spaces(texts) if self.drops_spaces else texts
