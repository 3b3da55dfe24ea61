"""SentencePiece encoding and decoding, with each piece's byte span in the original text.

Normalisation records the source offset of each output byte. Pieces cover the normalised text without gaps or overlaps,
so looking up their cumulative lengths in that alignment gives their spans. This lets byte-level labels, such as PII
annotations, be mapped to tokens.

Token ids are packed as little-endian unsigned 32-bit integers. The model is read once and serialised with the tasks,
and no shuffle is needed. Models must be BPE with byte fallback and have no user-defined or unused pieces.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from feedtrace.llm import batches as arrays
from feedtrace.llm.fragments import SPACE_MARK, FragmentEncoder, byte_pairs, split_texts
from feedtrace.llm.normalisation import TEXT_END, CharacterMap, Normaliser

_ID_DTYPE = np.dtype("<u4")
_PIECE_TYPES = ModelProto.SentencePiece
_ENCODED_FIELDS = {"ids": "binary", "begins": "array<int>", "ends": "array<int>"}
# Python's "surrogateescape" handler decodes each invalid UTF-8 byte to one of these code points.
_INVALID_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}")


def _read_model(path: str) -> bytes:
    serialised = Path(path).read_bytes()
    model = ModelProto.FromString(serialised)
    trainer_spec = model.trainer_spec
    unsupported_types = {piece.type for piece in model.pieces} & {
        _PIECE_TYPES.USER_DEFINED,
        _PIECE_TYPES.UNUSED,
    }
    if (
        trainer_spec.model_type != TrainerSpec.BPE
        or not trainer_spec.byte_fallback
        or unsupported_types
    ):
        raise ValueError(
            f"{path} must be a BPE model with byte fallback, and without user-defined or unused pieces."
        )
    if (
        trainer_spec.treat_whitespace_as_suffix
        or model.denormalizer_spec.precompiled_charsmap
    ):
        raise ValueError(
            f"{path} puts spaces after words or has rules for decoding, which isn't supported."
        )
    return serialised


def _safe_split_boundaries(pieces: list[str]) -> np.ndarray:
    """Return a mask of the byte pairs that are safe to split because they never occur within a piece or character."""
    is_boundary, (data, offsets) = np.ones((256, 256), bool), arrays.unpack_binary(
        pa.array(pieces)
    )
    is_boundary.ravel()[np.delete(byte_pairs(data), offsets[:-1])] = False
    is_boundary[:, 0x80:0xC0] = False
    return is_boundary


def _decode_utf8_lossy(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(_INVALID_BYTES)


class PieceModel:
    """Encodes and decodes slices of texts using a model's lookup tables, which store space marks as plain spaces."""

    def __init__(self, serialised: bytes):
        model = ModelProto.FromString(serialised)
        norm_spec = model.normalizer_spec
        trainer_spec = model.trainer_spec
        self._markers = trainer_spec.bos_id, trainer_spec.eos_id
        rules = (
            CharacterMap(norm_spec.precompiled_charsmap)
            if norm_spec.precompiled_charsmap
            else None
        )
        self._normalise = Normaliser(
            rules, norm_spec.add_dummy_prefix, norm_spec.remove_extra_whitespaces
        )
        self._costs = {}
        self._ids = {}
        self._byte_ids = {}
        surfaces = []
        for piece_id, piece in enumerate(model.pieces):
            text = piece.piece.replace(SPACE_MARK, " ")
            packed_id = piece_id.to_bytes(_ID_DTYPE.itemsize, "little")
            if piece.type == _PIECE_TYPES.NORMAL:
                self._costs[text], self._ids[text] = -piece.score, packed_id
                surfaces.append(text.encode())
            elif piece.type == _PIECE_TYPES.BYTE:
                surfaces.append(bytes.fromhex(text.strip("<>").removeprefix("0x")))
                self._byte_ids[ord(surfaces[-1])] = packed_id
            else:
                surfaces.append(
                    trainer_spec.unk_surface.encode()
                    if piece.type == _PIECE_TYPES.UNKNOWN
                    else b""
                )
        self._surfaces = pa.array(surfaces)
        self._lengths = np.array([*map(len, surfaces)])
        self._starts_word = np.array(
            [piece.piece.startswith(SPACE_MARK) for piece in model.pieces]
        )
        self._is_boundary = _safe_split_boundaries(list(self._costs))
        self._encode_fragments = FragmentEncoder(
            lambda fragments: [*map(self._fragment_ids, fragments)]
        )

    def _merged(self, text: str) -> list[str]:
        """Apply BPE merges until none remain, highest score first and leftmost on ties."""
        get_cost, size = self._costs.get, len(text)
        # Doubly linked list of symbol start positions. All other positions point past the end of the text.
        next_start = list(range(1, size + 3))
        prev_start = list(range(-1, size))
        heap = [
            (cost, n, n + 2)
            for n in range(size - 1)
            if (cost := get_cost(text[n : n + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = next_start[start]
            if next_start[middle] == end:
                next_start[start], next_start[middle], prev_start[end] = (
                    end,
                    size + 1,
                    start,
                )
                if (
                    start
                    and (cost := get_cost(text[prev_start[start] : end])) is not None
                ):
                    heappush(heap, (cost, prev_start[start], end))
                if (
                    end < size
                    and (cost := get_cost(text[start : next_start[end]])) is not None
                ):
                    heappush(heap, (cost, start, next_start[end]))
        return [text[start:end] for start, end in enumerate(next_start) if end <= size]

    def _fragment_ids(self, fragment: bytes) -> bytes:
        symbols = self._merged(fragment.decode())
        return b"".join(
            [
                self._ids.get(sym) or b"".join(map(self._byte_ids.get, sym.encode()))
                for sym in symbols
            ]
        )

    def encode(self, texts: pa.Array, with_markers: bool) -> pa.Array:
        normalised = self._normalise(texts)
        text_offsets = normalised.offsets()
        text_ids = np.arange(len(texts) + 1)
        normalised_texts = arrays.pack_binary(
            normalised.data[normalised.data != TEXT_END], text_offsets - text_ids
        )
        data, offsets = arrays.unpack_binary(
            self._encode_fragments(split_texts(normalised_texts, self._is_boundary))
        )
        ids = data.view(_ID_DTYPE)
        offsets = offsets // _ID_DTYPE.itemsize
        lengths = self._lengths[ids]
        normalised_ends = np.cumsum(lengths) + np.repeat(
            text_ids[:-1], np.diff(offsets)
        )
        begins = normalised.source[normalised_ends - lengths]
        ends = normalised.source[normalised_ends]
        if with_markers:
            indices = np.repeat(offsets, 2)[1:-1]
            offsets = offsets + 2 * text_ids
            marker_offsets = np.outer(
                np.diff(arrays.unpack_binary(texts)[1]), [0, 1]
            ).ravel()
            ids = np.insert(
                ids, indices, np.tile(np.array(self._markers, _ID_DTYPE), len(texts))
            )
            begins = np.insert(begins, indices, marker_offsets)
            ends = np.insert(ends, indices, marker_offsets)
        columns = (
            arrays.pack_binary(ids, offsets),
            arrays.to_list_array(begins, offsets),
            arrays.to_list_array(ends, offsets),
        )
        return pa.StructArray.from_arrays(columns, list(_ENCODED_FIELDS))

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces in a decoded text that were added by the normaliser."""
        count = 0
        for piece_id in filter(self._lengths.take, ids):
            count += self._starts_word[piece_id]
            if not (
                self._normalise.drops_spaces
                and self._starts_word[piece_id]
                and self._lengths[piece_id] == 1
            ):
                break
        return (
            count if self._normalise.adds_space or self._normalise.drops_spaces else 0
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        data, offsets = arrays.unpack_binary(packed_ids)
        ids, offsets = data.view(_ID_DTYPE), offsets // _ID_DTYPE.itemsize
        # Byte pieces cannot form a character across a control token, so decode each segment separately.
        boundaries = np.union1d(offsets, np.flatnonzero(self._lengths[ids] == 0))
        segments = [
            *map(
                _decode_utf8_lossy,
                arrays.concat_binary(self._surfaces.take(ids), boundaries).to_pylist(),
            )
        ]
        texts = (
            "".join(segments[start:end])
            for start, end in pairwise(np.searchsorted(boundaries, offsets))
        )
        prefix_lengths = (
            self._added_spaces(ids[start:end]) for start, end in pairwise(offsets)
        )
        return pa.array(
            [text[n_spaces:] for text, n_spaces in zip(texts, prefix_lengths)],
            pa.string(),
        )


@lru_cache(maxsize=1)
def _get_worker_model(serialised: bytes) -> PieceModel:
    return PieceModel(serialised)


def encode(docs: DataFrame, model_path: str, with_markers: bool = False) -> DataFrame:
    """Tokenize ``text``, adding the packed token ``ids`` and each token's span as ``begins`` and ``ends``.

    Spans are end-exclusive UTF-8 byte offsets into the original text. When one character produces several pieces, the
    last gets its span and the others get empty spans. ``with_markers`` adds the model's BOS and EOS ids, with empty
    spans at the start and end of the text.

    Null text is treated as empty and yields no ids other than BOS and EOS. Invalid UTF-8 is first replaced with U+FFFD.
    Rows are processed independently, so duplicates get the same result. Other columns are preserved unless an output
    column shares their name.
    """
    serialised = _read_model(model_path)

    def make_encoder():
        model = _get_worker_model(serialised)
        return lambda texts: model.encode(texts, with_markers)

    encoded = arrays.sliced_udf(
        make_encoder, ", ".join(map(" ".join, _ENCODED_FIELDS.items()))
    )(make_valid_utf8("text"))
    return docs.withColumn("ids", encoded).withColumns(
        {name: col("ids")[name] for name in _ENCODED_FIELDS}
    )


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode the packed ``ids`` into a ``decoded`` column, replacing any existing column of that name.

    Null ids decode to an empty string, control tokens are skipped, and each byte piece that is not part of a valid
    character becomes U+FFFD. An out-of-vocabulary id raises an error.
    """
    serialised = _read_model(model_path)
    return encoded.withColumn(
        "decoded",
        arrays.sliced_udf(lambda: _get_worker_model(serialised).decode, "string")(
            "ids"
        ),
    )
