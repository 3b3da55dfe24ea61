"""Queries that run each corpus operator with its production settings, given ``(spark, tables_dir)``.

``tables_dir`` contains ``documents.parquet`` (doc_id, text, lang, source, n_chars) and ``embeddings.parquet`` (vec_id,
embedding). Tokenizer files are loaded from ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from feedtrace.llm import bpe, language_id, sentence_pieces, token_files
from feedtrace.llm.collocations import mine_collocations
from feedtrace.llm.embedding_dedup import link_embeddings
from feedtrace.llm.fragments import tokenizer_path
from feedtrace.llm.line_dedup import remove_repeated_lines
from feedtrace.llm.minhash import near_duplicate_classes
from feedtrace.llm.mixing import MixPlan, plan_mix
from feedtrace.llm.substring_dedup import remove_repeated_passages
from feedtrace.llm.token_counts import count_tokens
from feedtrace.llm.top_k import top_inner_products
from feedtrace.sources.tables import table_path
from feedtrace.workspace import new_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def read_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "embeddings"))


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with source weights cycling through 3, 1, 2, a budget of 1.5x total words and at most two epochs."""
    return plan_mix(docs, weights=(3, 1, 2), budget_share=1.5, max_epochs=2)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and hashes of its token ids and decoded text."""
    return bpe.round_trip(
        read_documents(spark, tables_dir), tokenizer_path(BYTE_TOKENIZER)
    ).selectExpr(
        "doc_id",
        "length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def embedding_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each vector's link count at cosine similarity >= 0.95, its connected component and whether it is kept."""
    return link_embeddings(read_embeddings(spark, tables_dir), threshold=0.95)


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, returning word counts and a hash of each remaining text."""
    return remove_repeated_passages(
        read_documents(spark, tables_dir), window=50
    ).selectExpr("doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, and the words it contributes to the standard mix."""
    return plan_standard_mix(read_documents(spark, tables_dir)).usage()


def minhash_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (0.8 similarity on five-word shingles) and whether it is kept."""
    return near_duplicate_classes(read_documents(spark, tables_dir))


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's predicted language and score. The 25% marked ``held_out`` are excluded from training."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_documents(spark, tables_dir)
    predictions = language_id.identify_languages(
        docs, language_id.train(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def top_k_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top five other vectors by quantised inner product for each vector whose id is divisible by 50."""
    vectors = read_embeddings(spark, tables_dir)
    return top_inner_products(
        vectors.filter(col("vec_id") % 50 == 0), vectors, k=5, scale=256
    )


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, returning each document's text and its removed lines."""
    return remove_repeated_lines(read_documents(spark, tables_dir)).selectExpr(
        "doc_id", "text", "bigint(size(removed_lines)) AS n_removed", "removed_lines"
    )


def huffman_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's start offset, token count and checksum."""
    output_dir = new_folder(spark, "tokens")
    token_files.write_token_files(
        read_documents(spark, tables_dir),
        output_dir,
        tokenizer_path(WORD_TOKENIZER),
        end_id=1,
    )
    stored = token_files.read_token_files(spark, output_dir)
    return stored.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each document's bytes and SentencePiece tokens, and flag documents over the 4,096-token context limit."""
    counts = count_tokens(
        read_documents(spark, tables_dir), tokenizer_path(PIECE_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to four words that occur at least 30 times."""
    return mine_collocations(
        read_documents(spark, tables_dir), top=2000, min_count=30, max_words=4
    )


def sentence_piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, hashes of its ids and decoded text, and bytes spanned."""
    model_path = tokenizer_path(PIECE_TOKENIZER)
    encoded = sentence_pieces.encode(
        read_documents(spark, tables_dir), model_path, with_markers=True
    )
    return sentence_pieces.decode(encoded, model_path).selectExpr(
        "doc_id",
        "length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "bigint(element_at(ends, -2) - begins[1]) AS spanned_bytes",
    )
