"""Synthetic test texts and vectors, plus helpers shared by the brute-force reference implementations."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Hashable, Iterable
from string import ascii_lowercase

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

_SYLLABLES = [
    "ba",
    "do",
    "fi",
    "gu",
    "ka",
    "le",
    "mo",
    "ni",
    "po",
    "ré",
    "su",
    "ti",
    "vo",
    "wü",
    "za",
]

# Column names that operators use internally, plus two that need quoting.
CLASHING_NAMES = [
    *(
        "text_hash",
        "node",
        "label",
        "first",
        "start",
        "starts",
        "count",
        "size",
        "row",
        "rest",
        "doc",
        "found",
    ),
    *(
        "entry",
        "queue",
        "ids",
        "decoded",
        "score",
        "rank",
        "n_tokens",
        "removed_lines",
        "kept",
        "a.b",
        "c d",
    ),
]

# Synthetic text designed to exercise edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "12345 !!! ---",
    "  two  spaces,\ttab\r\nand\n\n\nbreaks \n ",
    "It's they're we'll I'D ''s ?'t 'tis",
    "a<|endoftext|>b \n<|endoftext|> <|startoftext|> <|endof <s> </s> <unk> <0x0A>",
    "no break    space　\nwide\x85 next\x1c sep ▁mark▁ ▁",
    "漢字かな 한글 ελληνικΆΣ İstanbul é ́ ﬁ 🙂👩‍👩‍👧 \x00�﻿",
    "ab" * 20_000,
]


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_changes: int) -> str:
    """Return the text with ``n_changes`` randomly chosen words replaced."""
    parts = text.split(" ")
    for index in rng.sample(range(len(parts)), n_changes):
        parts[index] = generate_text(rng, 1)
    return " ".join(parts)


def make_edge_case_documents(first_id: int) -> list[Document]:
    """Return edge-case texts, a text over 1 MB, a duplicate row, two texts sharing an ID, and null and negative IDs."""
    rng = random.Random(first_id)
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(rng, 150_000), generate_text(rng, 70)],
            first_id,
        )
    )
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_text(rng, 60)),
        (None, rows[-1][1]),
        (None, None),
        (-5, generate_text(rng, 9)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and ``extra_schema`` columns, followed by ``CLASHING_NAMES``."""
    return with_clashing_columns(
        spark.createDataFrame(list(rows), f"doc_id long, text string{extra_schema}")
    )


def create_embeddings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.coalesce(3).select(
        "*", *(lit(name).alias(name) for name in CLASHING_NAMES)
    )


def read_rows(tables_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{tables_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def collect_row_counts(df: DataFrame) -> Counter:
    """Collect a DataFrame and count the occurrences of each row."""
    return Counter(map(tuple, df.collect()))


def query_duckdb_row_counts(tables_dir: str, sql: str) -> Counter:
    """Run a DuckDB query against ``embeddings`` and count the occurrences of each result row."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tables_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        return Counter(connection.sql(sql).fetchall())


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def label_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def make_shared_passage_rows() -> list[Document]:
    """Generate 160 lines sharing a passage. Only the last 40 are near-duplicates of others, with evenly spaced edits."""
    rng = random.Random(18)

    def generate_letters(length: int) -> str:
        return "".join(rng.choices(ascii_lowercase, k=length))

    passage, suffixes = " ".join(generate_letters(5) for _ in range(22)), [
        generate_letters(70) for _ in range(120)
    ]
    suffixes += [
        "".join(
            char if index % 3 else generate_letters(1)
            for index, char in enumerate(suffix)
        )
        for suffix in suffixes[:40]
    ]
    return list(enumerate(f"{passage} {suffix}" for suffix in suffixes))
