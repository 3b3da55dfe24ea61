"""Helpers for keying documents and joining operator results back to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

# Composite key of a document. The hash disambiguates rows that incorrectly share an id.
DOCUMENT_KEY = ["doc_id", "text_hash"]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key and ``text``, dropping rows with a null id or text."""
    return docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    ).filter("doc_id IS NOT NULL AND text IS NOT NULL")


def join_on_document_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results`` (at most one row per document key) to ``docs``, replacing columns of the same name."""
    result_cols = [name for name in results.columns if name not in DOCUMENT_KEY]
    join_condition = expr(
        "doc.doc_id = found.doc_id AND xxhash64(doc.text) = found.text_hash"
    )
    joined = (
        docs.drop(*result_cols)
        .alias("doc")
        .join(results.alias("found"), join_condition, "left")
    )
    return joined.select("doc.*", *(f"found.{name}" for name in result_cols))
