"""Test that length-limited Huffman codes are optimal and token files round-trip the tokenizer output exactly."""

from __future__ import annotations

import struct
import zlib
from collections import Counter
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedtrace.llm import queries
from feedtrace.llm.fragments import tokenizer_path
from feedtrace.llm.huffman import CanonicalCode, code_lengths
from feedtrace.llm.token_files import read_token_files, write_token_files
from feedtrace.session import temporary_settings
from tests.llm.corpora import documents, read_rows, collect_row_counts

TOKENIZER_PATH = tokenizer_path(queries.WORD_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)


def pack_token_ids(text: str | None, end_id: int = 1) -> bytes:
    ids = [
        *REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]
    return struct.pack(f"<{len(ids)}I", *ids)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 10**6), min_size=1, max_size=8), st.integers(3, 6))
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    lengths = code_lengths(np.array([0, *counts]), max_bits).tolist()
    candidates = combinations_with_replacement(range(1, max_bits + 1), len(counts))
    min_cost = min(
        np.dot(c, sorted(counts, reverse=True))
        for c in candidates
        if sum(2.0**-bits for bits in c) <= 1
    )
    assert (
        lengths[0] == 0
        and max(lengths) <= max_bits
        and sum(2.0**-bits for bits in lengths[1:]) <= 1
    )
    assert np.dot(lengths[1:], counts) == min_cost


def test_rejects_too_many_ids_for_max_bits():
    with pytest.raises(ValueError, match="9 ids"):
        code_lengths(np.ones(9, np.int64), 3)


def test_codes_are_canonical():
    stream, checkpoints = CanonicalCode(np.array([2, 1, 3, 3], np.uint8)).encode(
        np.array([0, 1, 2, 3]), block_size=2
    )
    assert f"{int.from_bytes(stream):016b}" == "10" + "0" + "110" + "111" + "0000000"
    assert checkpoints.tolist() == [0, 3]


@pytest.mark.parametrize("max_bits", [6, 24])
def test_blocks_decode_independently_from_their_checkpoints(max_bits):
    code = CanonicalCode(code_lengths(2 ** np.arange(40), max_bits))
    ids = np.random.default_rng(1).integers(40, size=1000)
    stream, checkpoints = code.encode(ids, block_size=64)
    assert code.decode(stream, checkpoints, 64).ravel()[:1000].tolist() == ids.tolist()
    assert (
        code.decode(stream, checkpoints[7:8], 64).ravel().tolist()
        == ids[448:512].tolist()
    )


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_edge_case_rows_round_trip_in_order_across_multiple_files(
    spark, odd_rows, tmp_path, end_id
):
    output_dir = tmp_path / "token files"
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            documents(spark, odd_rows), str(output_dir), TOKENIZER_PATH, end_id
        )
    # Simulate a partial file left by a task that failed mid-write.
    (output_dir / "tokens-00000001-lost.huff").write_bytes(b"FTHUFF01")
    rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()

    assert Counter((row.doc_id, row.ids) for row in rows) == Counter(
        (i, pack_token_ids(text, end_id)) for i, text in odd_rows
    )
    assert [row.doc_id for row in rows] == sorted(
        i for i, _ in odd_rows if i is not None
    ) + [None, None]
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )
    assert all(len(row.ids) == 4 * row.n_tokens for row in rows)
    assert len(list(output_dir.glob("*.huff"))) > 2


def test_detects_corruption_and_refuses_to_overwrite_output(spark, tmp_path):
    docs_df = documents(spark, [(1, "some words to store")])
    write_token_files(docs_df, str(tmp_path), TOKENIZER_PATH, end_id=1)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), TOKENIZER_PATH, end_id=1)
    (token_file,) = tmp_path.glob("*.huff")
    content = token_file.read_bytes()
    token_file.write_bytes(content[:-1] + bytes([content[-1] ^ 0x80]))
    with pytest.raises(Exception, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_rejects_spark_only_filesystem_before_encoding(spark, tmp_path):
    unreadable_df = spark.range(1).selectExpr(
        "id AS doc_id", "string(raise_error('A text was read.')) AS text"
    )
    with temporary_settings(
        spark, {"fs.viewfs.mounttable.corpus.link./data": tmp_path.as_uri()}
    ):
        with pytest.raises(
            ValueError, match="can't write token files to viewfs://corpus/data/tokens"
        ):
            write_token_files(
                unreadable_df, "viewfs://corpus/data/tokens", TOKENIZER_PATH, end_id=1
            )


def test_empty_table_round_trips(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), TOKENIZER_PATH, end_id=1)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_query_round_trips_all_documents(spark, sample_dir):
    expected, offset = Counter(), 0
    for doc_id, text in sorted(read_rows(sample_dir, "documents", "doc_id", "text")):
        expected[
            doc_id,
            offset,
            len(pack_token_ids(text)) // 4,
            zlib.crc32(pack_token_ids(text)),
        ] += 1
        offset += len(pack_token_ids(text)) // 4
    assert (
        collect_row_counts(queries.huffman_token_files(spark, sample_dir)) == expected
    )
