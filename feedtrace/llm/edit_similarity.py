"""Edit distance threshold checks that use only built-in Spark functions and run in linear time for most pairs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    call_function,
    coalesce,
    collect_list,
    count,
    encode,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    levenshtein,
    lit,
    map_from_entries,
    octet_length,
    regexp_extract_all,
    sequence,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from feedtrace.functions.arrays import bind, with_pushdown_barrier, make_struct

# Number of words that the greedy alignment searches ahead for a match.
_LOOK_AHEAD = 4
# Chunk sizes, in words, for comparing long texts. Larger chunks cost more but tolerate larger word shifts.
_PIECE_WORDS = (4, 24, 144)
# Chunking is much cheaper than the exact distance only if at least this many edits are allowed per word in a chunk.
_EDITS_PER_PIECE_WORD = 12
# Block size and search window size, in bytes, for matching blocks against the other text.
_STRIP_BYTES, _STRIP_REACH = 12, 2048
# Below this many allowed edits, the exact distance is cheap enough to compute first for unlikely matches.
_FEW_EDITS = 256
# Number of hash buckets for character counts. Collisions only loosen the bound.
_CHARACTER_CLASSES = 128


def character_counts(texts: DataFrame) -> DataFrame:
    """Return the character ``counts`` per hash bucket for each ``node`` with non-empty ``text``."""
    # UTF-32 uses four bytes per character, which allows random access without scanning or splitting the text.
    encoded = texts.select(
        "node", with_pushdown_barrier(encode("text", "UTF-32")).alias("units")
    ).filter("length(units) > 0")
    positions = encoded.withColumn("at", explode(expr("sequence(1, length(units), 4)")))
    by_bucket = positions.groupBy(
        "node",
        expr(f"pmod(hash(substring(units, at, 4)), {_CHARACTER_CLASSES}) AS class"),
    )
    by_node = by_bucket.agg(count("*").cast("int").alias("count")).groupBy("node")
    histograms = by_node.agg(
        map_from_entries(collect_list(struct("class", "count"))).alias("found")
    )
    counts = transform(
        lit(list(range(_CHARACTER_CLASSES))),
        lambda i: zeroifnull(try_element_at("found", i)),
    )
    return histograms.select("node", counts.alias("counts"))


def _max_edit_distance(
    min_similarity: float, left_length: Column, right_length: Column
) -> Column:
    return floor(
        greatest(left_length, right_length) * (1 - min_similarity) + 1e-9
    ).cast("int")


def may_be_edit_similar(min_similarity: float, left: Column, right: Column) -> Column:
    """Prefilter pairs for :func:`is_edit_similar` using only ``length`` and ``counts``, with no false negatives.

    An edit adds at most one character, so each character of the longer text that the other lacks costs one edit.
    """
    min_counts = zip_with(left["counts"], right["counts"], lambda a, b: least(a, b))
    overlap = aggregate(min_counts, lit(0), lambda acc, n: acc + n)
    lengths = (left["length"], right["length"])
    return greatest(*lengths) - overlap <= _max_edit_distance(min_similarity, *lengths)


def _aligned_distance(left: Column, right: Column) -> Column:
    """Compute an upper bound on the edit distance in linear time by greedily aligning equal words.

    Between two aligned words, the cost is the full length of the longer of the two texts' gaps.
    """

    def align(right_words: Column) -> Column:
        def close_gap(state: Column, skipped: Column) -> Column:
            right_gap = (
                F.length(array_join(F.slice(right_words, state["next"], skipped), ""))
                + skipped
            )
            return state["edits"] + greatest(state["gap"], when(skipped > 0, right_gap))

        def advance(state: Column, word: Column) -> Column:
            position = state["next"]
            gap = state["gap"]
            edits = state["edits"]
            match_pos = array_position(
                F.slice(right_words, position, _LOOK_AHEAD), word
            ).cast("int")
            return (
                when(
                    get(right_words, position - 1) == word,
                    make_struct(next=position + 1, gap=lit(0), edits=edits + gap),
                )
                .when(
                    match_pos > 0,
                    make_struct(
                        next=position + match_pos,
                        gap=lit(0),
                        edits=close_gap(state, match_pos - 1),
                    ),
                )
                .otherwise(
                    make_struct(
                        next=position, gap=gap + F.length(word) + 1, edits=edits
                    )
                )
            )

        left_words = split(left, " ")
        initial = make_struct(next=lit(1), gap=lit(0), edits=lit(0))
        return aggregate(
            left_words,
            initial,
            advance,
            lambda state: close_gap(state, F.size(right_words) + 1 - state["next"]),
        )

    return bind(split(right, " "), align)


def _strip_distance(left: Column, right: Column) -> Column:
    """Like :func:`_aligned_distance`, but align byte blocks, which needs no spaces and recovers from long insertions."""

    def align(texts: Column) -> Column:
        left_bytes, right_bytes = texts[0], texts[1]

        def advance(state: Column, start: Column) -> Column:
            position = state["next"]
            gap = state["gap"]
            edits = state["edits"]
            block = substring(left_bytes, start, _STRIP_BYTES)
            window = substring(right_bytes, position, _STRIP_REACH)
            size = F.length(block)

            def next_state(skipped: Column) -> Column:
                matched = make_struct(
                    next=position + skipped + size,
                    gap=lit(0),
                    edits=edits + greatest(gap, skipped),
                )
                unmatched = make_struct(next=position, gap=gap + size, edits=edits)
                return when(skipped < F.length(window), matched).otherwise(unmatched)

            before_match = call_function(
                "substring_index", window.cast("string"), block.cast("string"), lit(1)
            )
            return bind(octet_length(before_match), next_state)

        block_starts = sequence(
            lit(1), greatest(F.length(left_bytes), lit(1)), lit(_STRIP_BYTES)
        )
        return aggregate(
            block_starts,
            make_struct(next=lit(1), gap=lit(0), edits=lit(0)),
            advance,
            lambda state: state["edits"]
            + greatest(state["gap"], F.length(right_bytes) + 1 - state["next"]),
        )

    return bind(array(left.cast("binary"), right.cast("binary")), align)


def _piecewise_distance(left: Column, right: Column, n_words: int) -> Column:
    """Sum the edit distances of corresponding ``n_words``-word chunks, giving an upper bound in linear time."""
    chunks = (
        regexp_extract_all(text, lit(f"(?:[^ ]+ ?| ){{1,{n_words}}}"), 0)
        for text in (left, right)
    )
    distances = zip_with(
        *chunks,
        lambda a, b: when(a == b, 0).otherwise(
            coalesce(levenshtein(a, b), F.length(a), F.length(b))
        ),
    )
    return aggregate(distances, lit(0), lambda acc, distance: acc + distance)


def _common_affix_length(
    affix_fn: Callable[[Column, Column], Column],
    left: Column,
    right: Column,
    max_length: Column,
) -> Column:
    """Binary search for the length of the common prefix (``F.left``) or suffix (``F.right``), up to ``max_length``."""

    def search(limit: Column) -> Column:
        def extend(matched: Column, step: Column) -> Column:
            length = matched + step
            return when(
                (length <= limit) & (affix_fn(left, length) == affix_fn(right, length)),
                length,
            ).otherwise(matched)

        return aggregate(lit([2**power for power in range(30, -1, -1)]), lit(0), extend)

    return bind(max_length, search)


def _strip_common_affixes(left: Column, right: Column) -> Column:
    """Strip the common prefix and suffix from both texts, which does not change their edit distance."""
    min_length = least(F.length(left), F.length(right))

    def trim(prefix_len: Column) -> Column:
        suffix_len = _common_affix_length(F.right, left, right, min_length - prefix_len)
        return bind(
            suffix_len,
            lambda n: array(
                *(
                    s.substr(prefix_len + 1, F.length(s) - prefix_len - n)
                    for s in (left, right)
                )
            ),
        )

    return bind(_common_affix_length(F.left, left, right, min_length), trim)


def is_edit_similar(
    min_similarity: float, left: Column, right: Column, is_likely: bool = True
) -> Column:
    """Return whether 1 - edit distance / longer length is at least ``min_similarity``.

    Progressively tighter and more expensive upper bounds accept most pairs, and only the rest need the quadratic exact
    distance. If ``is_likely`` is false, short texts skip those bounds, which only affects performance.
    """
    max_edits = _max_edit_distance(min_similarity, F.length(left), F.length(right))
    use_bounds = lit(True) if is_likely else max_edits >= _FEW_EDITS

    def is_within_max_edits(trimmed: Column) -> Column:
        left_trimmed = trimmed[0]
        right_trimmed = trimmed[1]
        is_within = (
            greatest(F.length(left_trimmed), F.length(right_trimmed)) <= max_edits
        )
        for n_words in _PIECE_WORDS:
            is_cheaper = use_bounds & (max_edits >= n_words * _EDITS_PER_PIECE_WORD)
            is_within |= is_cheaper & (
                _piecewise_distance(left_trimmed, right_trimmed, n_words) <= max_edits
            )
        return is_within | (
            call_function("levenshtein", left_trimmed, right_trimmed, max_edits) >= 0
        )

    is_aligned = (_aligned_distance(left, right) <= max_edits) | (
        _strip_distance(left, right) <= max_edits
    )
    return (use_bounds & is_aligned) | bind(
        _strip_common_affixes(left, right), is_within_max_edits
    )
