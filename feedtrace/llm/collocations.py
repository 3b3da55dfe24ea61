"""Collocation mining: find frequent phrases whose parts rarely occur separately."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    explode,
    expr,
    lit,
    sequence,
    struct,
    when,
)

from feedtrace.llm.phrase_counts import frequent_phrases
from feedtrace.operators.skew import lookup_join, with_row_number
from feedtrace.workspace import materialize, stored_result

_PHRASE_KEY = ["lang", "phrase"]
# Counts fit in 64 bits, but their products may overflow.
_WIDE_DECIMAL = "decimal(20, 0)"


def _subphrase(start: Column | int, size: Column | int) -> Column:
    return array_join(F.slice(F.split("phrase", " "), start, size), " ")


def _drop_subsumed_phrases(
    candidates: DataFrame, max_words: int, fragment_percent: int
) -> DataFrame:
    """Drop a candidate if a single longer candidate accounts for at least ``fragment_percent`` of its count."""
    size = col("size")
    subphrase_cols = (
        when(
            (length < size) & (offset + length <= size), _subphrase(offset + 1, length)
        )
        for length in range(2, max_words + 1)
        for offset in range(max_words - length + 1)
    )
    subphrases = candidates.select(
        "lang", explode(array_compact(array(*subphrase_cols))).alias("phrase"), "count"
    )
    max_parent_counts = subphrases.groupBy(*_PHRASE_KEY).agg(
        F.max("count").cast(_WIDE_DECIMAL).alias("longer")
    )
    not_subsumed = col("longer").isNull() | (
        100 * col("longer") < fragment_percent * col("count").cast(_WIDE_DECIMAL)
    )
    return (
        candidates.join(max_parent_counts, _PHRASE_KEY, "left")
        .filter(not_subsumed)
        .drop("longer")
    )


def _score_candidates(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Score each candidate by its lowest-scoring split.

    Subphrases of a frequent phrase are also frequent, so they are always present in ``counts``.
    """
    split, size = col("cut"), col("size")
    splits = candidates.withColumn("cut", explode(sequence(lit(1), size - 1))).select(
        *_PHRASE_KEY,
        col("count").alias("a"),
        split,
        _subphrase(1, split).alias("head"),
        _subphrase(split + 1, size).alias("tail"),
    )
    for part_col, count_col in (("head", "l"), ("tail", "r")):
        splits = lookup_join(
            splits,
            counts.select(*_PHRASE_KEY, "count").toDF("lang", part_col, count_col),
            ["lang", part_col],
        )
    score = expr(
        f"2000000 * CAST(a AS {_WIDE_DECIMAL}) DIV (CAST(l AS {_WIDE_DECIMAL}) + r) AS score"
    )
    min_scores = splits.groupBy(*_PHRASE_KEY, "a").agg(
        F.min(struct(score, "cut", "l", "r")).alias("weakest")
    )
    return min_scores.select(*_PHRASE_KEY, "a", "weakest.*")


def rank_collocations(
    counts: DataFrame, max_words: int = 4, fragment_percent: int = 80
) -> DataFrame:
    """Compute the full :func:`mine_collocations` ranking from the output of :func:`frequent_phrases`."""
    candidates = _drop_subsumed_phrases(
        counts.filter(col("size").between(2, max_words)), max_words, fragment_percent
    )
    scored = _score_candidates(candidates, counts).withColumns(
        {"by_score": -col("score"), "by_count": -col("a")}
    )
    ranked = with_row_number(
        materialize(scored), ["lang"], ["by_score", "by_count", "phrase"], "rank"
    )
    word_totals = counts.filter("size = 0").selectExpr("lang", "count AS n")
    return lookup_join(ranked, word_totals, ["lang"]).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


@stored_result
def mine_collocations(
    docs: DataFrame,
    top: int | None = 2000,
    min_count: int = 30,
    max_words: int = 4,
    fragment_percent: int = 80,
) -> DataFrame:
    """Return the ``top`` collocations per ``lang`` (all if None) with ``rank``, ``phrase``, four counts and ``score``.

    Candidates have 2 to ``max_words`` words and a count ``a`` of at least ``min_count``; ``n`` is the language's total
    word count. Each split of a candidate gives two parts with counts ``l`` and ``r``, and their Dice coefficient in
    integer millionths. The score is the minimum over all splits, using the first split on ties. A candidate is dropped
    as a fragment if a longer candidate containing it has at least ``fragment_percent`` of its count. Results are
    ranked by descending score, then descending count, then phrase in UTF-8 order.

    See :func:`frequent_phrases` for how texts, nulls and duplicate rows are counted. Languages without candidates
    produce no rows.
    """
    if max_words < 2:
        raise ValueError("A collocation has at least two words.")
    ranked = rank_collocations(
        frequent_phrases(docs, min_count, max_words), max_words, fragment_percent
    )
    return ranked if top is None else ranked.filter(col("rank") <= top)
