"""Suggest fuzzy matches for output columns that have no exact name match.

Names are compared only within buckets that have few query names or few candidates, so the work stays linear. An
oversized bucket is split without losing matches: each candidate is divided into five segments, and two edits affect at
most two of them, so any match contains the other three at nearly the same position. Names that are equal outside the
same two segments form a new bucket. If that is still oversized, the text of those two segments is split recursively.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    expr,
    inline,
    least,
    left,
    length,
    levenshtein,
    lit,
    struct,
    upper,
    when,
    xxhash64,
)

from feedtrace.functions.text import strip
from feedtrace.operators.skew import lookup_join
from feedtrace.operators.spec_model import trace_column_paths
from feedtrace.workspace import Snapshot, materialize

MAX_EDIT_DISTANCE = 2
_NUM_SEGMENTS = 5


def _enumerate_segment_splits(length_deltas: list[int]) -> Column:
    """Enumerate every pair of segments with every length change that edits to them can cause.

    Adjacent segments form one gap, where only the total change matters. This also covers two edits in a
    single segment.
    """
    splits = {
        (
            first,
            second,
            first_delta if second > first + 1 else 0,
            first_delta + second_delta,
        )
        for first, second in combinations(range(_NUM_SEGMENTS), 2)
        for first_delta in length_deltas
        for second_delta in length_deltas
    }
    structs = ", ".join(f"struct{split}" for split in sorted(splits))
    return expr(f"array({structs})")


def _split_into_buckets(names: DataFrame) -> DataFrame:
    """Assign each name to one ``bucket`` per split of its ``rest``, and set ``rest`` to the text in the two gaps."""
    rest = col("rest")
    first = col("first")
    second = col("second")
    candidate_length = length(rest) - col("growth")

    def segment_start(segment: Column) -> Column:
        return (candidate_length * segment / _NUM_SEGMENTS).cast("int")

    def slice_rest(start: Column, end: Column) -> Column:
        return rest.substr(start + 1, end - start)

    prefix_end = segment_start(first)
    suffix_start = segment_start(second + 1) + col("growth")
    is_adjacent = second == first + 1
    middle_start = when(is_adjacent, suffix_start).otherwise(
        segment_start(first + 1) + col("early_growth")
    )
    middle_end = middle_start + segment_start(second) - segment_start(first + 1)
    key_parts = [
        left(rest, prefix_end),
        slice_rest(middle_start, middle_end),
        slice_rest(suffix_start, length(rest)),
    ]
    splits = when(col("is_offered"), _enumerate_segment_splits([0])).otherwise(
        _enumerate_segment_splits([-1, 0, 1])
    )
    return (
        names.select(
            "*", inline(splits).alias("first", "second", "early_growth", "growth")
        )
        .filter(
            (candidate_length >= 0)
            & (prefix_end <= middle_start)
            & (middle_end <= suffix_start)
        )
        .withColumns(
            {
                "bucket": xxhash64(
                    "bucket", candidate_length, first, second, *key_parts
                ),
                "rest": concat(
                    slice_rest(prefix_end, middle_start),
                    slice_rest(middle_end, suffix_start),
                ),
            }
        )
        .select(*names.columns)
        .distinct()
    )


def _match_within_buckets(names: DataFrame, bucket_keys: list[str]) -> DataFrame:
    """Join query names to the candidates in the same bucket that are within ``MAX_EDIT_DISTANCE``."""
    queries = names.filter("NOT is_offered").select(*bucket_keys, "column_name", "text")
    candidates = (
        names.filter("is_offered")
        .select(*bucket_keys, "column_name", "text")
        .toDF(*bucket_keys, "suggestion", "other")
    )
    distance = levenshtein("text", "other", MAX_EDIT_DISTANCE)
    return (
        queries.join(candidates, bucket_keys)
        .withColumn("distance", distance)
        .filter("distance >= 0")
    )


def find_nearest_names(
    names: DataFrame, scope_cols: list[str], bucket_size: int = 128
) -> DataFrame:
    """Find the closest candidate (``is_offered``) within two edits of each query ``column_name``, per ``scope_cols``.

    Case and padding are ignored, and ties go to the smallest ``suggestion``. A bucket is oversized if both its query
    and candidate counts exceed ``bucket_size``; this threshold doesn't affect the result.
    """
    bucket_keys = ["bucket", *scope_cols]
    is_candidate = col("is_offered")
    normalized_name = upper(strip(col("column_name")))
    is_splittable = F.max(when(is_candidate, length("rest"))) > MAX_EDIT_DISTANCE
    is_oversized = (
        least(count_if(is_candidate), count_if(~is_candidate)) > bucket_size
    ) & is_splittable
    names = names.withColumns(
        {"text": normalized_name, "rest": normalized_name, "bucket": lit(0)}
    )
    matches = []
    while True:
        names = materialize(names)
        oversized = Snapshot(
            names.groupBy(*bucket_keys)
            .agg(is_oversized.alias("is_crowded"))
            .filter("is_crowded")
        )
        if not oversized.count:
            break
        matches.append(
            _match_within_buckets(
                lookup_join(names, oversized.rows, bucket_keys, "anti"), bucket_keys
            )
        )
        names = _split_into_buckets(
            lookup_join(names, oversized.rows, bucket_keys, "semi")
        )
    return (
        reduce(DataFrame.union, matches, _match_within_buckets(names, bucket_keys))
        .groupBy(*scope_cols, "column_name")
        .agg(F.min(struct("distance", "suggestion")).alias("best"))
        .select(*scope_cols, "column_name", "best.suggestion", "best.distance")
    )


def find_near_miss_columns(spec: DataFrame) -> DataFrame:
    """Suggest the most likely source column for output columns that are missing from their source."""
    paths = trace_column_paths(spec).filter(
        "has_intermediate AND (in_output OR in_source)"
    )
    names = paths.selectExpr(
        "namespace",
        "int(record_type) AS rec_type",
        "column_name",
        "in_source AS is_offered",
    )
    return find_nearest_names(names, ["namespace", "rec_type"])
