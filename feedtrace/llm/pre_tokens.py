"""Public tokenizers applied one pre-token at a time.

A pre-token here is a word with the white space before it, or the punctuation after a word. Encoding a text's pre-tokens
one by one gives the ids of the whole text, so a corpus costs only as much as its distinct pre-tokens.
"""

from __future__ import annotations

import os
import string
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedtrace.llm.fragments import SPACE_MARK, Fragments, split_texts

# Made-up text with every kind of cut, on which a tokenizer must prove that cutting changes nothing.
_PROBE_TEXT = (
    " It's a test,  with gaps.\n\nNew   line; naïve café 漢字 12 34?! End:\t'tis \n "
)

# The protocol buffer "normalizer_spec { add_dummy_prefix: false }". Appended to a model, it overrides that setting.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"


def _word_boundaries() -> np.ndarray:
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[:, list(b" \n")] = True
    is_boundary[np.ix_(list(string.ascii_letters.encode()), list(b".,;:!?"))] = True
    return is_boundary


_WORD_BOUNDARIES = _word_boundaries()


class _JsonTokenizer:
    """A ``tokenizers`` file, without truncation, padding or added special tokens."""

    def __init__(self, content: bytes):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def vocabulary_size(self) -> int:
        return max(self._tokenizer.get_vocab().values()) + 1

    def indivisible_strings(self) -> list[str]:
        return [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    def cut(self, texts: pa.Array) -> Fragments:
        return split_texts(texts, _WORD_BOUNDARIES)

    def encode(self, pre_tokens: list[bytes]) -> list[list[int]]:
        words = [pre_token.decode(errors="replace") for pre_token in pre_tokens]
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                words, add_special_tokens=False
            )
        ]

    def encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class _PieceTokenizer:
    """A SentencePiece model. The space that it puts before a text goes before the first pre-token only."""

    def __init__(self, content: bytes):
        self._whole = SentencePieceProcessor(model_proto=content)
        self._piecewise = SentencePieceProcessor(model_proto=content + _NO_DUMMY_PREFIX)
        self._prefix = " " if self._whole.normalize("a").startswith(SPACE_MARK) else ""

    def vocabulary_size(self) -> int:
        return self._whole.get_piece_size()

    def indivisible_strings(self) -> list[str]:
        pieces = self._whole.id_to_piece(list(range(self.vocabulary_size())))
        return [piece.replace(SPACE_MARK, " ") for piece in pieces]

    def cut(self, texts: pa.Array) -> Fragments:
        prefixed = pc.if_else(
            pc.equal(texts, ""),
            texts,
            pc.binary_replace_slice(texts, 0, 0, self._prefix),
        )
        return split_texts(prefixed, _WORD_BOUNDARIES)

    def encode(self, pre_tokens: list[bytes]) -> list[list[int]]:
        return self._piecewise.encode(
            [pre_token.decode(errors="replace") for pre_token in pre_tokens],
            num_threads=1,
        )

    def encode_whole(self, text: str) -> list[int]:
        return self._whole.encode(text)


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a ``.json`` or ``.model`` file. It travels with the tasks, so executors needn't see the path."""

    content: bytes
    is_json: bool

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        """Read a tokenizer, refusing one whose tokens can reach across pre-tokens."""
        file = cls(Path(path).read_bytes(), path.endswith(".json"))
        tokenizer = file.load()
        indivisible = pa.array(tokenizer.indivisible_strings(), pa.string())
        piecewise = list(
            chain.from_iterable(
                tokenizer.encode(
                    tokenizer.cut(pa.array([_PROBE_TEXT])).values.to_pylist()
                )
            )
        )
        cuts_a_token = len(split_texts(indivisible, _WORD_BOUNDARIES).values) > len(
            indivisible
        )
        if cuts_a_token or piecewise != tokenizer.encode_whole(_PROBE_TEXT):
            raise ValueError(f"{path} can't be applied word by word.")
        return file

    def load(self) -> _JsonTokenizer | _PieceTokenizer:
        return (
            _JsonTokenizer(self.content)
            if self.is_json
            else _PieceTokenizer(self.content)
        )
