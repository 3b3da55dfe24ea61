"""Build a tokenized training mix from raw documents: language filter, line dedup, near-dedup, mixing and BPE.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns. Edge cases are handled as documented by the operators in :mod:`feedtrace.llm`; the first
stage drops texts that are null or contain no letters, and every stage accepts an empty table.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    length,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from feedtrace.llm import bpe, language_id, line_dedup, minhash, queries
from feedtrace.llm.fragments import tokenizer_path
from feedtrace.llm.stored_order import with_stored_position
from feedtrace.session import build_session
from feedtrace.workspace import Snapshot, materialize, scratch_space, stored_result


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents that match no known language."""
    return language_id.filter_by_language_score(docs, language_id.train(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines, recompute ``n_chars``, and drop documents that contained only duplicate lines."""
    other_columns = struct("*").dropFields("text").alias("rest")
    cleaned = line_dedup.remove_repeated_lines(
        docs.select("doc_id", "text", other_columns)
    )
    updated_columns = {"text": col("text"), "n_chars": length("text").cast("long")}
    columns = [
        updated_columns.get(name, col("rest")[name]).alias(name)
        for name in docs.columns
    ]
    return cleaned.filter(~line_dedup.has_only_duplicate_lines()).select(*columns)


@stored_result
def _near_duplicate_ids_before_line_dedup(
    docs: DataFrame, originals: DataFrame
) -> DataFrame:
    """Return the ids of documents that were near-duplicates of another document in ``docs`` before line dedup."""
    line_hashes = transform(split("text", "\n"), lambda line: xxhash64(line))
    remaining = docs.select(
        col("doc_id").alias("left_id"), line_hashes.alias("left_lines")
    )
    is_original = (col("doc_id") == col("left_id")) & (
        size(array_except("left_lines", line_hashes)) == 0
    )
    matched_originals = materialize(
        originals.select("doc_id", "text").join(remaining, is_original, "semi")
    )
    return (
        minhash.near_duplicate_classes(matched_originals)
        .groupBy("doc_id")
        .agg(F.max("kept").alias("kept"))
        .filter("NOT kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near-duplicates.

    Line dedup reduces a near-duplicate to its modified lines, which no longer match the rest of its cluster. Documents
    are therefore compared on both their current text and their original text in ``documents``.
    """
    duplicate_ids = _near_duplicate_ids_before_line_dedup(
        docs, queries.read_documents(spark, sf_dir)
    )
    deduplicated = minhash.drop_near_duplicates(docs)
    return deduplicated.join(
        duplicate_ids, deduplicated["doc_id"] == duplicate_ids["doc_id"], "anti"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the standard mix, and return the rows in mix order."""
    start_column = f"start_{uuid.uuid4().hex}"
    return (
        queries.plan_standard_mix(docs)
        .documents(docs, start_column=start_column)
        .orderBy(start_column)
        .drop(start_column)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``position`` in the mix, its packed token ids, and whether they decode losslessly."""
    mix = with_stored_position(docs, "doc_id", "lang", "source", "text")
    return bpe.round_trip(mix, tokenizer_path(queries.BYTE_TOKENIZER)).selectExpr(
        *mix.columns[:-1],
        "length(ids) DIV 4 AS n_tokens",
        "ids",
        "decoded = ifnull(text, '') AS is_lossless",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("minhash_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written to the shared folder and freed after the next stage."""
    docs = queries.read_documents(spark, sf_dir)
    previous_snapshot = None
    for _, stage in STAGES:
        with scratch_space(spark):
            snapshot = Snapshot(stage(spark, docs, sf_dir))
            docs = snapshot.keep()
        if previous_snapshot:
            previous_snapshot.discard()
        previous_snapshot = snapshot
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the encoded mix"
    )
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_space(spark):
        run(spark, options.tables).orderBy("position").write.parquet(options.output)


if __name__ == "__main__":
    main()
