"""Test that token counts computed per pre-token match tokenizing the whole text."""

from __future__ import annotations

from collections import Counter
from functools import cache
from itertools import chain

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedtrace.llm import queries
from feedtrace.llm.fragments import tokenizer_path
from feedtrace.llm.pre_tokens import TokenizerFile
from feedtrace.llm.token_counts import count_tokens
from tests.llm.corpora import documents, read_rows, collect_row_counts

TOKENIZER_NAMES = [
    queries.PIECE_TOKENIZER,
    queries.BYTE_TOKENIZER,
    queries.WORD_TOKENIZER,
]
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r  \x85▁'.,;:!?1aΣé́漢🙂",
    "  ",
    "...",
    "'s",
    "The",
    "<s>",
    "<|endoftext|>",
]


@cache
def whole_text_encoder(name: str):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def piecewise_tokenizer(name: str):
    return TokenizerFile.read(tokenizer_path(name)).load()


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
@settings(max_examples=400, deadline=None, database=None)
@given(
    text=st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=40
    ).map("".join)
)
def test_pre_token_encoding_matches_whole_text_encoding(name, text):
    tokenizer = piecewise_tokenizer(name)
    pre_tokens = tokenizer.cut(pa.array([text])).values.to_pylist()
    assert list(
        chain.from_iterable(tokenizer.encode(pre_tokens))
    ) == whole_text_encoder(name)(text)


@pytest.mark.parametrize(
    ("name", "max_common"), list(zip(TOKENIZER_NAMES, [500, 0, 10**6], strict=True))
)
def test_edge_case_counts_match_reference_regardless_of_join_split(
    spark, odd_rows, name, max_common
):
    encode = whole_text_encoder(name)
    assert collect_row_counts(
        count_tokens(documents(spark, odd_rows), tokenizer_path(name), max_common)
    ) == Counter(
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in odd_rows
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_pre_tokens_has_zero_counts(spark, rows):
    counts_df = count_tokens(
        documents(spark, rows), tokenizer_path(queries.PIECE_TOKENIZER)
    )
    assert collect_row_counts(counts_df) == Counter(
        (doc_id, 0, 0) for doc_id, _ in rows
    )


def test_rejects_tokenizer_with_multi_word_token(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.BYTE_TOKENIZER))
    tokenizer.add_tokens(["two words"])
    tokenizer.save(path := str(tmp_path / "phrases.json"))
    with pytest.raises(ValueError, match="word by word"):
        TokenizerFile.read(path)


def test_query_flags_documents_exceeding_context_length(spark, sample_dir):
    encode = whole_text_encoder(queries.PIECE_TOKENIZER)
    assert collect_row_counts(queries.token_counts(spark, sample_dir)) == Counter(
        (doc_id, len(text.encode()), len(encode(text)), len(encode(text)) > 4096)
        for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text")
    )
