"""Count tokens per document without materializing each document's token ids.

Each distinct pre-token in the corpus is tokenized once. Its piece count is then joined to the per-document pre-token
frequencies and summed. The join is split to avoid skew: a size-limited set of the most frequent pre-tokens (the hot
keys) is sent to every task for a map-side join, and the rest go through a shuffle join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    floor,
    inline,
    length,
    log2,
    monotonically_increasing_id,
    zeroifnull,
)

from feedtrace.llm.batches import to_list_array, iter_slices
from feedtrace.llm.fragments import Fragments
from feedtrace.llm.pre_tokens import TokenizerFile
from feedtrace.operators.skew import lookup_join
from feedtrace.workspace import materialize, stored_result

_SLICE_BYTES = 2**22
_COMMON_PRE_TOKEN_BYTES = 32
_FREQUENCIES_SCHEMA = "doc_id long, n_bytes long, common_pieces long, rare array<struct<pre_token: binary, frequency: long>>"


def _pre_tokenize(
    batches: Iterator[pa.RecordBatch], file: TokenizerFile
) -> Iterator[tuple[pa.RecordBatch, Fragments]]:
    tokenizer = file.load()
    for batch in batches:
        for rows in iter_slices(batch, batch["text"], _SLICE_BYTES):
            yield rows, tokenizer.cut(rows["text"])


def _piece_counts(texts: DataFrame, file: TokenizerFile) -> DataFrame:
    """Return each distinct ``pre_token`` with its number of ``pieces`` and its ``popularity`` (log-scaled frequency)."""

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, pre_tokens in _pre_tokenize(batches, file):
            yield pa.record_batch(
                pre_tokens.values.value_counts().flatten(), ["pre_token", "frequency"]
            )

    @arrow_udf("long")
    def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = file.load()
        for batch in batches:
            for pre_tokens in iter_slices(batch, batch):
                yield pa.array(
                    map(len, tokenizer.encode(pre_tokens.to_pylist())), pa.int64()
                )

    return (
        texts.select("text")
        .mapInArrow(count_pre_tokens, "pre_token binary, frequency long")
        .groupBy("pre_token")
        .agg(floor(4 * log2(F.sum("frequency"))).alias("popularity"))
        .withColumn("pieces", count_pieces("pre_token"))
    )


def _most_common_pre_tokens(piece_counts: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` of the most frequent short pre-tokens, selected using a histogram of at most 256 rows."""
    short_pre_tokens = piece_counts.filter(
        length("pre_token") <= _COMMON_PRE_TOKEN_BYTES
    )
    histogram = sorted(
        short_pre_tokens.groupBy("popularity").count().collect(), reverse=True
    )
    cumulative_counts = np.cumsum([count for _, count in histogram])
    top_bins = [
        popularity
        for (popularity, _), total in zip(histogram, cumulative_counts, strict=True)
        if total <= limit
    ]
    return (
        short_pre_tokens.filter(col("popularity").isin(top_bins))
        .select("pre_token", "pieces")
        .toArrow()
    )


def _pre_token_frequencies(
    texts: DataFrame, file: TokenizerFile, common_pre_tokens: pa.Table
) -> DataFrame:
    """Return each document's total piece count for ``common_pre_tokens`` and its ``rare`` pre-token frequencies."""

    def join_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, pre_tokens in _pre_tokenize(batches, file):
            encoded = pre_tokens.values.dictionary_encode()
            pre_token_rows = np.repeat(
                np.arange(len(rows)), np.diff(pre_tokens.offsets)
            )
            packed_keys, frequency = np.unique(
                pre_token_rows << 32 | encoded.indices.to_numpy(), return_counts=True
            )
            row_indices = packed_keys >> 32
            dict_indices = packed_keys & 0xFFFFFFFF
            piece_counts = (
                common_pre_tokens["pieces"]
                .take(pc.index_in(encoded.dictionary, common_pre_tokens["pre_token"]))
                .fill_null(-1)
                .to_numpy()
            )
            is_rare = piece_counts[dict_indices] < 0
            common_pieces = np.bincount(
                row_indices,
                np.where(is_rare, 0, piece_counts[dict_indices] * frequency),
                len(rows),
            )
            rare_fields = [
                encoded.dictionary.take(dict_indices[is_rare]),
                frequency[is_rare],
            ]
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "n_bytes": pc.binary_length(rows["text"])
                    .fill_null(0)
                    .cast(pa.int64()),
                    "common_pieces": common_pieces.astype(np.int64),
                    "rare": to_list_array(
                        pa.StructArray.from_arrays(
                            rare_fields, ["pre_token", "frequency"]
                        ),
                        np.searchsorted(row_indices[is_rare], np.arange(len(rows) + 1)),
                    ),
                }
            )

    return texts.mapInArrow(join_common, _FREQUENCIES_SCHEMA)


@stored_result
def count_tokens(
    docs: DataFrame, tokenizer_file: str, max_common: int = 2**18
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` per row, excluding BOS, EOS and added special tokens.

    ``tokenizer_file`` is a ``tokenizers`` file (``.json``) or a SentencePiece model. At most ``max_common`` pre-tokens
    of up to 32 bytes are sent to every task; this doesn't affect the counts. Null text is treated as empty. Each input
    row produces exactly one output row, including duplicates and rows with a null or shared id.
    """
    file = TokenizerFile.read(tokenizer_file)
    texts = docs.select(col("doc_id").cast("long"), "text")
    piece_counts = materialize(_piece_counts(texts, file))
    frequencies = _pre_token_frequencies(
        texts, file, _most_common_pre_tokens(piece_counts, max_common)
    )
    indexed = materialize(
        frequencies.withColumn("row_no", monotonically_increasing_id())
    )
    rare_pieces = (
        lookup_join(
            indexed.select("row_no", inline("rare")), piece_counts, ["pre_token"]
        )
        .groupBy("row_no")
        .agg(F.sum(col("frequency") * col("pieces")).alias("rare_pieces"))
    )
    n_tokens = col("common_pieces") + zeroifnull("rare_pieces")
    return indexed.join(rare_pieces, "row_no", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )
