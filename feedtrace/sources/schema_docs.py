"""Readers and parsers for JSON schema documents with dynamic keys that name record types.

Documents come in two formats: ``{KEY: {"columns": [{"name", "type"}]}}`` and, in the last slot,
``{KEY: [{"name", "type"}]}``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    max_by,
    posexplode,
    posexplode_outer,
    size,
    struct,
    when,
    xxhash64,
)

from feedtrace.functions.arrays import last_per_key
from feedtrace.functions.json_text import is_json_object, json_members, parse_json

# Documents in this slot map each key directly to a list of columns.
BARE_LIST_SLOT = 3

_COLUMNS_SCHEMA = "array<struct<name: string, type: string>>"


def read_schema_docs(
    spark: SparkSession, namespace: str, paths: Sequence[str]
) -> DataFrame:
    """Read a namespace's documents into the ``schema_docs`` schema. ``paths`` must be in slot order."""
    documents = [
        spark.read.text(path, wholetext=True).select(
            xxhash64("_metadata.file_path", lit(slot)).alias("doc_id"),
            lit(namespace).alias("namespace"),
            lit(slot).alias("slot"),
            col("value").alias("body"),
        )
        for slot, path in enumerate(paths, start=1)
    ]
    return reduce(DataFrame.unionByName, documents)


def find_unreadable_docs(docs: DataFrame) -> DataFrame:
    """Return the documents that aren't JSON objects, which the other functions skip."""
    return docs.filter(~is_json_object(col("body")))


def _with_parsed_columns(keys: DataFrame) -> DataFrame:
    """Parse each key's JSON ``value`` into ``columns``, using the format for its slot."""
    value = col("value")
    columns = when(
        col("slot") == BARE_LIST_SLOT, parse_json(value, _COLUMNS_SCHEMA)
    ).otherwise(parse_json(value, f"columns {_COLUMNS_SCHEMA}")["columns"])
    return keys.withColumn("columns", coalesce(columns, array())).drop("value")


def explode_document_keys(docs: DataFrame) -> DataFrame:
    """Return one row per document and key (``dataset_name``) with ``columns``. Duplicate keys keep the last value."""
    keys = docs.select(
        "doc_id",
        "slot",
        inline(last_per_key(json_members(col("body")), "key")).alias(
            "dataset_name", "value"
        ),
    )
    return _with_parsed_columns(keys)


def merge_document_keys(docs: DataFrame) -> DataFrame:
    """Merge each namespace's documents into one row per key (``dataset_name``), keeping only its last occurrence.

    ``slot`` and ``columns`` come from that occurrence, ``overridden`` counts the other documents with the same key, and
    ``first_mention`` orders the keys by first occurrence.
    """
    members = docs.select(
        "namespace",
        "slot",
        "doc_id",
        posexplode(json_members(col("body"))).alias("position", "member"),
    )
    sort_key = struct("slot", "doc_id", "position")
    keys = members.groupBy("namespace", col("member.key").alias("dataset_name")).agg(
        F.max("slot").alias("slot"),
        max_by("member.value", sort_key).alias("value"),
        F.min(sort_key).alias("first_mention"),
        (size(collect_set("doc_id")) - 1).alias("overridden"),
    )
    return _with_parsed_columns(keys)


def flatten_keys(keys: DataFrame) -> DataFrame:
    """Explode ``columns`` into one row per element, with a 1-based ``ordinal``, ``column_name`` and ``column_type``."""
    other_columns = [name for name in keys.columns if name != "columns"]
    exploded_df = keys.select(
        *other_columns, posexplode_outer("columns").alias("index", "column")
    )
    return exploded_df.filter(col("index").isNotNull()).select(
        *other_columns,
        (col("index") + 1).alias("ordinal"),
        col("column.name").alias("column_name"),
        col("column.type").alias("column_type"),
    )
