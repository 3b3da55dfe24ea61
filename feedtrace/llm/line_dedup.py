"""Fuzzy line deduplication across a corpus, using only built-in Spark functions.

Lines are normalised to lower-case alphanumeric words, and exact duplicates are reduced to their first occurrence. The
distinct lines are joined on SimHash blocks to find candidate pairs (:mod:`feedtrace.llm.simhash`). Candidates match if
their edit similarity meets the threshold, and only the first line in the corpus of each connected component is kept.

Exact duplicates after normalisation are always found, and no line is removed without a verified match. The components
are the same as if all candidates were compared, regardless of bucket size. Only the hash is probabilistic: the more
scattered the edits, the less likely two lines are to become candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from feedtrace.functions.arrays import bind, with_pushdown_barrier
from feedtrace.llm.edit_similarity import (
    character_counts,
    is_edit_similar,
    may_be_edit_similar,
)
from feedtrace.llm.frames import DOCUMENT_KEY, join_on_document_key, select_keyed_texts
from feedtrace.llm.simhash import (
    bucket_members,
    candidate_pairs,
    open_members,
    open_pairs,
    with_simhash,
)
from feedtrace.operators.components import connected_components
from feedtrace.operators.skew import lookup_join
from feedtrace.workspace import materialize, stored_result

# This nesting lets Java's regex engine match a letter in one check instead of traversing all three character classes.
_WORD_CHARACTERS = r"\p{L}[\p{M}\p{N}]"
# Matches any word separator other than a single space.
_IRREGULAR_SEPARATOR = f"[^{_WORD_CHARACTERS}](?:[^{_WORD_CHARACTERS}]++|(?<! ))"
# Composite key of a normalised line.
_DIGEST_COLUMNS = ["digest", "digest_rest"]


def _normalise_line(line: Column) -> Column:
    return trim(regexp_replace(lower(line), _IRREGULAR_SEPARATOR, " "))


def _has_word(text: Column) -> Column:
    return text.rlike(f"[{_WORD_CHARACTERS}]")


def _distinct_lines(texts: DataFrame) -> DataFrame:
    """Return the digest, ``text`` and first position of each distinct, non-empty normalised line."""
    lines = texts.select(
        *DOCUMENT_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.withColumn(
        "text", with_pushdown_barrier(_normalise_line(col("line")))
    ).filter("text <> ''")
    by_digest = lines.groupBy(
        *(xxhash64(lit(name), "text").alias(name) for name in _DIGEST_COLUMNS)
    )
    return by_digest.agg(
        F.min(struct(*DOCUMENT_KEY, "line_no", "text")).alias("first")
    ).select(*_DIGEST_COLUMNS, "first.*")


def _with_normalised_text(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up the given distinct lines in ``texts`` and return their ``node`` and normalised ``text``."""
    line_refs = lines.groupBy(*DOCUMENT_KEY).agg(
        collect_list(struct("line_no", "node")).alias("wanted")
    )
    joined = texts.join(line_refs.hint("shuffle_hash"), DOCUMENT_KEY).dropDuplicates(
        DOCUMENT_KEY
    )
    joined = joined.withColumn("lines", split("text", "\n")).select(
        *DOCUMENT_KEY, "lines", inline("wanted")
    )
    return joined.select(
        "node", _normalise_line(col("lines")[col("line_no")]).alias("text")
    )


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the ``src`` and ``dst`` components of each edge in ``links`` and return the updated ``labels``."""
    components = connected_components(
        labels.select(col("label").alias("node")).distinct(), links
    )
    return materialize(
        lookup_join(labels, components.toDF("label", "group"), ["label"]).selectExpr(
            "node", "group label"
        )
    )


def _merge_verified_pairs(
    labels: DataFrame, pairs: DataFrame, node_texts: DataFrame, min_similarity: float
) -> DataFrame:
    """Verify the ``pairs`` that aren't connected yet and return the updated component ``label`` of each ``node``."""
    for node_column, label_column in (("one", "src"), ("other", "dst")):
        pairs = lookup_join(
            pairs, labels.toDF(node_column, label_column), [node_column]
        )
    pairs = pairs.filter("src <> dst")
    for node_column in ("one", "other"):
        pairs = lookup_join(
            pairs,
            node_texts.select("node", "text").toDF(node_column, f"{node_column}_text"),
            [node_column],
        )
    are_similar = is_edit_similar(min_similarity, col("one_text"), col("other_text"))
    return _merged(labels, pairs.filter(are_similar))


def _merge_verified_pairs_tiled(
    labels: DataFrame, entries: DataFrame, node_texts: DataFrame, min_similarity: float
) -> DataFrame:
    """Verify all unresolved pairs of ``entries`` and return the updated ``labels``.

    Pairs are verified in the partition that generates them, to avoid shuffling each text once per pair. Few of them
    match. Character counts, computed once per line, prune the most expensive pairs without reading their texts.
    """
    # Counting costs far more than the input size suggests, so set the partition count instead of leaving it to AQE.
    node_texts = materialize(
        node_texts.repartition(
            int(node_texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "node",
        )
    )
    with_counts = entries.join(node_texts, "node").join(
        character_counts(node_texts), "node"
    )
    char_stats = (
        struct(f"{side}.length", f"{side}.counts") for side in ("one", "other")
    )
    pairs = open_pairs(
        materialize(with_counts),
        min_similarity,
        may_be_edit_similar(min_similarity, *char_stats),
    )
    are_similar = is_edit_similar(
        min_similarity, col("one.text"), col("other.text"), is_likely=False
    )
    # A plain filter would be pushed into the join condition, where it might run before the cheaper predicates.
    is_match = with_pushdown_barrier(are_similar).alias("is_link")
    compared_pairs = pairs.select(
        col("one.label").alias("src"), col("other.label").alias("dst"), is_match
    )
    new_labels = entries.select("node", "label").distinct().join(labels, "node", "anti")
    return _merged(
        labels.union(new_labels), compared_pairs.filter("is_link").distinct()
    )


@stored_result
def _kept_line_numbers(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Return ``kept`` for each document key: the numbers of the lines that occur first in their component."""
    if not 0 < min_similarity <= 1:
        raise ValueError("The similarity must be above 0 and at most 1.")
    lines = materialize(
        with_simhash(_distinct_lines(texts)).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    members = bucket_members(lines)
    pairs = candidate_pairs(lines, min_similarity, members)
    candidate_nodes = pairs.select(
        explode(array("one", "other")).alias("node")
    ).distinct()
    node_texts = materialize(
        _with_normalised_text(lines.join(candidate_nodes, "node"), texts)
    )

    # Comparing with centres first resolves large near-duplicate clusters in one comparison per line; few pairs remain.
    labels = node_texts.selectExpr("node", "node AS label")
    for has_centre in (True, False):
        labels = _merge_verified_pairs(
            labels,
            pairs.filter(col("has_centre") == has_centre),
            node_texts,
            min_similarity,
        )
    entries = open_members(members, labels, pairs, min_similarity)
    if not entries.isEmpty():
        unresolved_texts = _with_normalised_text(
            lines.join(entries, "node", "semi"), texts
        )
        labels = _merge_verified_pairs_tiled(
            labels, entries, unresolved_texts, min_similarity
        )
    position = struct(*DOCUMENT_KEY, "line_no")
    canonical_nodes = (
        labels.join(lines, "node")
        .groupBy("label")
        .agg(min_by("node", position).alias("node"))
    )
    retained_lines = lines.join(
        labels.join(canonical_nodes, "node", "anti"), "node", "anti"
    )
    return retained_lines.groupBy(*DOCUMENT_KEY).agg(
        collect_list("line_no").alias("kept")
    )


def remove_repeated_lines(docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Remove duplicate lines from each row's ``text`` and add their zero-based line numbers as ``removed_lines``.

    Lines are split on line feeds. Candidates match if ``1 - edit distance / longer normalised length`` is at least
    ``min_similarity``. Each component keeps, verbatim, its earliest line in the document with the smallest id. Lines
    are compared in full, regardless of length. This takes linear time if they are unrelated or differ in a few words,
    and quadratic time if they share most of their text but are still close to the threshold. Lines that overlap
    heavily without matching are compared pairwise, however many there are.

    Lines without a letter or digit are always kept, so null and empty texts are unchanged; a text that loses all its
    lines becomes empty. Rows with a null id are excluded from deduplication. Duplicate rows get the same result, and
    different texts with the same id are ordered by hash. Other columns pass through, except that an existing
    ``removed_lines`` column is overwritten.
    """
    line_numbers = col("removed_lines")
    lines = split("text", "\n")

    def complement_indices(lines: Column) -> Column:
        return array_except(
            sequence(lit(0), size(lines) - 1), coalesce(line_numbers, array())
        )

    # Temporarily store the kept line numbers in removed_lines to avoid colliding with another input column.
    joined = join_on_document_key(
        docs,
        _kept_line_numbers(select_keyed_texts(docs), min_similarity).withColumnRenamed(
            "kept", "removed_lines"
        ),
    )
    removed_indices = bind(
        lines,
        lambda arr: F.filter(complement_indices(arr), lambda i: _has_word(arr[i])),
    )
    joined = joined.withColumn(
        "removed_lines",
        coalesce(when(col("doc_id").isNotNull(), removed_indices), array()),
    )
    cleaned_text = bind(
        lines,
        lambda arr: array_join(
            transform(complement_indices(arr), lambda i: arr[i]), "\n"
        ),
    )
    return joined.withColumn(
        "text", when(size(line_numbers) > 0, cleaned_text).otherwise(col("text"))
    )


def has_only_duplicate_lines() -> Column:
    """Return a predicate for rows from :func:`remove_repeated_lines` that contained only duplicate lines."""
    return (size("removed_lines") > 0) & ~_has_word(col("text"))
