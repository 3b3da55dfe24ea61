"""Byte-level BPE encoding and decoding by forced-boundary splitting.

A merge cannot span two bytes that are never adjacent in a vocabulary token. Texts are split at such byte pairs, the
fragments are encoded independently, and their ids are concatenated. Fragments are short and repeat often, so most are
served from a cache. The ids match those of the ``tokenizers`` library without added special tokens, truncation or
padding; a special token's string inside a text is encoded as that token.

Ids are packed into one binary value per text, as little-endian unsigned 32-bit integers. Rows are processed
independently, without a shuffle. All rows and columns are preserved, including duplicate rows and rows with null ids.
An output column replaces an input column of the same name.
"""

from __future__ import annotations

import json
import re
import struct
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers.pre_tokenizers import ByteLevel

from feedtrace.llm.batches import concat_binary, sliced_udf, unpack_binary
from feedtrace.llm.fragments import FragmentEncoder, byte_pairs, split_texts

# Contraction suffixes that the byte-level pre-tokenizer keeps attached to their apostrophe.
_CONTRACTIONS = [b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d"]


def _unicode_to_bytes() -> dict[int, int]:
    """Map the byte-level alphabet's code points from 256 up to bytes. Visible Latin-1 bytes represent themselves."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(remapped_bytes, start=256))


def safe_split_boundaries(tokens: list[bytes]) -> np.ndarray:
    """Return a mask of the byte pairs at which a text can be split without changing its token ids.

    Besides pairs inside a token, this excludes splits inside a UTF-8 character and before an apostrophe, where the
    pre-tokenizer would treat the fragment differently from the full text.
    """
    data, offsets = unpack_binary(pa.array([*filter(None, tokens), *_CONTRACTIONS]))
    is_boundary = np.ones((256, 256), bool)
    is_boundary.flat[np.delete(byte_pairs(data), offsets[:-1])] = False
    is_boundary[:, 0x80:0xC0] = False
    is_boundary[:, ord("'")] = False
    return is_boundary


class BpeCodec:
    """BPE encoder and decoder for one tokenizer file, with a cache of encoded fragments."""

    def __init__(self, definition: bytes):
        config = json.loads(definition)
        self._id_of = config["model"]["vocab"]
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._splitter = ByteLevel(
            add_prefix_space=False,
            use_regex=config["pre_tokenizer"].get("use_regex", True),
        )

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self._rank_of = {
            (self._id_of[left], self._id_of[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged_id = [self._id_of[left + right] for left, right in merges]

        byte_decoder = _unicode_to_bytes()
        id_to_bytes = {
            i: token.translate(byte_decoder).encode("latin-1", "ignore")
            for token, i in self._id_of.items()
        }
        id_to_bytes |= {i: token.encode() for token, i in self._special_ids.items()}
        # All out-of-range ids map to an extra empty token at the end.
        tokens = [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)]
        self._tokens = pa.array(tokens)
        self._is_boundary = safe_split_boundaries(tokens)
        self._encode_fragments = FragmentEncoder(
            lambda fragments: list(map(self._encode_fragment, fragments))
        )

    def _merge(self, ids: list[int | None]) -> list[int]:
        """Apply BPE merges to one word in O(n log n) time, lowest rank first and leftmost first on ties."""
        get_rank, n_ids = self._rank_of.get, len(ids)
        heap = [
            (rank, left)
            for left, pair in enumerate(pairwise(ids))
            if (rank := get_rank(pair)) is not None
        ]
        heapify(heap)
        ids.append(None)
        prev_index = list(range(-1, n_ids))
        next_index = list(range(1, n_ids + 1))
        while heap:
            rank, left = heappop(heap)
            right = next_index[left]
            if get_rank((ids[left], ids[right])) != rank:
                continue
            merged_id = ids[left] = self._merged_id[rank]
            ids[right] = None
            successor = next_index[left] = next_index[right]
            prev_index[successor] = left
            if (rank := get_rank((ids[prev_index[left]], merged_id))) is not None:
                heappush(heap, (rank, prev_index[left]))
            if (rank := get_rank((merged_id, ids[successor]))) is not None:
                heappush(heap, (rank, left))
        return [token_id for token_id in ids if token_id is not None]

    def _encode_fragment(self, fragment: bytes) -> bytes:
        ids = []
        for part in self._specials.split(fragment.decode(errors="replace")):
            if part in self._special_ids:
                ids.append(self._special_ids[part])
                continue
            for word, _ in self._splitter.pre_tokenize_str(part):
                ids += self._merge([self._id_of[char] for char in word])
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: pa.Array) -> pa.Array:
        return self._encode_fragments(split_texts(texts, self._is_boundary))

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        data, offsets = unpack_binary(packed_ids)
        ids = np.minimum(data.view("<u4"), len(self._tokens) - 1)
        text_bytes = concat_binary(self._tokens.take(ids), offsets // 4)
        return pa.array(
            [text.decode(errors="replace") for text in text_bytes.to_pylist()],
            pa.string(),
        )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])


@lru_cache(maxsize=1)
def _get_codec(definition: bytes) -> BpeCodec:
    """Return the codec for a definition. Each worker reuses its latest codec and fragment cache across tasks."""
    return BpeCodec(definition)


def _read_definition(tokenizer_file: str) -> bytes:
    """Read a tokenizer file to ship with the tasks. Raise ``ValueError`` unless it is plain byte-level BPE."""
    definition = Path(tokenizer_file).read_bytes()
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer.")
    return definition


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add an ``ids`` column with the packed token ids of ``text``. Null or empty text produces no tokens."""
    definition = _read_definition(tokenizer_file)
    return docs.withColumn(
        "ids", sliced_udf(lambda: _get_codec(definition).encode, "binary")("text")
    )


def decode(encoded_docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``ids``, including special tokens.

    Null ids decode to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    definition = _read_definition(tokenizer_file)
    return encoded_docs.withColumn(
        "decoded", sliced_udf(lambda: _get_codec(definition).decode, "string")("ids")
    )


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Apply :func:`encode` followed by :func:`decode`, using one Python worker instead of two."""
    definition = _read_definition(tokenizer_file)
    encode_and_decode = sliced_udf(
        lambda: _get_codec(definition).round_trip, "ids binary, decoded string"
    )
    round_tripped = docs.withColumn("ids", encode_and_decode("text"))
    return round_tripped.withColumns(
        {"ids": col("ids")["ids"], "decoded": col("ids")["decoded"]}
    )
