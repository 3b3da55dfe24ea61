"""Near-duplicate document detection using ProbMinHash (Ertl, 2020), LSH banding and exact verification.

Each document is represented by its word shingles, weighted by frequency. Documents are compared by probability Jaccard
similarity, which equals plain Jaccard similarity when no shingle repeats. Every shingle seeds a Poisson process whose
rate is its weight and whose arrivals are assigned to random registers. A register stores the shingle with the earliest
arrival, so two documents agree on it with probability equal to their similarity. Sampling stops for a shingle once its
arrival time exceeds the maximum across registers, which for long documents takes one or two arrivals.

Documents that agree on a band of registers are candidates, and matches are verified by exact similarity on the full
texts. A lossless bitmap filter (Sandes et al., 2020) first prunes nearly all candidates below the threshold. With the
default bands, the false negative rate is 1 in 15,000 at similarity 0.8 and 1 in several million at 0.85.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    get,
    least,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    sequence,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)

from feedtrace.llm import batches as arrays
from feedtrace.llm.frames import DOCUMENT_KEY, select_keyed_texts
from feedtrace.llm.linking import connect, find_collision_buckets
from feedtrace.operators.skew import lookup_join
from feedtrace.workspace import materialize, stored_result

# A text's distinct shingle hashes in ascending order, and their counts.
Shingles = tuple[np.ndarray, np.ndarray]

# Minimum size of a parity sketch, in bits per shingle and in 64-bit words.
_PARITY_BITS = 2
_COARSE_WORDS = 32
# Even the shortest text needs about a thousand arrivals to fill its registers.
_ROW_COST = 2**12
_TOLERANCE = 1e-12


def weighted_shingles(texts: pa.Array, size: int) -> list[Shingles]:
    """Return hashes and counts of each text's lower-case ``size``-word shingles. A shorter text yields one shingle."""
    words, offsets = arrays.split_words(pc.utf8_lower(texts))
    hashes = arrays.hash_words(words)
    shingles = arrays.hash_ngrams(hashes, size)
    shingles_per_text = (
        (
            shingles[start : end - size + 1]
            if end - start >= size
            else arrays.hash_ngrams(hashes[start:end], end - start)
        )
        for start, end in pairwise(offsets)
    )
    return [
        np.unique(text_shingles, return_counts=True)
        for text_shingles in shingles_per_text
    ]


def probability_jaccard(left: Shingles, right: Shingles) -> float:
    """Return the sum over shared shingles i of 1 / sum over all j of max(left[j] / left[i], right[j] / right[i])."""
    _, left_indices, right_indices = np.intersect1d(
        left[0], right[0], assume_unique=True, return_indices=True
    )
    # Shingles with the same pair of weights contribute the same term.
    weight_pairs, counts = np.unique(
        left[1][left_indices] << 32 | right[1][right_indices], return_counts=True
    )
    x = weight_pairs >> 32
    y = weight_pairs & 0xFFFFFFFF
    unshared = (left[1].sum() - x @ counts) / x + (right[1].sum() - y @ counts) / y
    return float(
        (
            counts / (unshared + np.maximum(x / x[:, None], y / y[:, None]) @ counts)
        ).sum()
    )


def minhash_signatures(documents: list[Shingles], n_registers: int) -> np.ndarray:
    """Compute each document's signature: the hash of the earliest-arriving shingle in each register."""
    shingles, rates = map(np.concatenate, zip(*documents, strict=True))
    doc_index = np.repeat(
        np.arange(len(documents)), [len(hashes) for hashes, _ in documents]
    )
    min_times = np.full(len(documents) * n_registers, np.inf)
    signatures = np.zeros(len(documents) * n_registers, np.uint64)
    last_times, n_draws = np.zeros(len(shingles)), 0
    while len(shingles):
        draw_ids = np.arange(n_draws + 1, n_draws + n_draws // 3 + 2, dtype=np.uint64)
        bits = arrays.mix64(shingles ^ arrays.mix64(draw_ids)[:, None])
        times = last_times - np.log(((bits >> 32) + 0.5) / 2**32).cumsum(axis=0) / rates
        slots = doc_index * n_registers + (
            (bits & 0xFFFFFFFF) * n_registers >> 32
        ).astype(np.int64)
        np.minimum.at(min_times, slots.ravel(), times.ravel())
        is_earliest = times == min_times[slots]
        signatures[slots[is_earliest]] = np.broadcast_to(shingles, slots.shape)[
            is_earliest
        ]
        active = times[-1] < min_times.reshape(-1, n_registers).max(axis=1)[doc_index]
        shingles = shingles[active]
        rates = rates[active]
        doc_index = doc_index[active]
        last_times = times[-1][active]
        n_draws += len(draw_ids)
    return signatures.reshape(-1, n_registers)


def _compute_lsh_buckets(
    texts: DataFrame, shingle_words: int, bands: int, band_size: int
) -> DataFrame:
    """Return each document key with a ``digest`` of its weighted shingles and its LSH ``buckets``, one per band."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        register_ids = np.arange(bands * band_size, dtype=np.uint64)
        for batch in batches:
            for rows in arrays.iter_slices(batch, batch["text"], row_cost=_ROW_COST):
                documents = weighted_shingles(rows["text"], shingle_words)
                register_hashes = arrays.mix64(
                    minhash_signatures(documents, len(register_ids)) + register_ids
                )
                buckets = (
                    register_hashes.reshape(-1, band_size).sum(axis=1).view(np.int64)
                )
                hash_columns = {
                    "digest": [
                        xxhash.xxh3_128_digest(hashes.tobytes() + counts.tobytes())
                        for hashes, counts in documents
                    ],
                    "buckets": arrays.to_list_array(
                        buckets, np.arange(len(rows) + 1) * bands
                    ),
                }
                yield pa.record_batch(
                    {name: rows[name] for name in DOCUMENT_KEY} | hash_columns
                )

    return texts.mapInArrow(
        hash_batches, "doc_id long, text_hash long, digest binary, buckets array<long>"
    )


def _parity_bitmap(hashes: np.ndarray, n_words: int) -> np.ndarray:
    """Build a bitmap in which each hash flips one bit."""
    words = np.zeros(n_words, np.uint64)
    np.bitwise_xor.at(words, (hashes >> 6) % n_words, np.uint64(1) << (hashes & 63))
    return words.view(np.int64)


def parity_sketches(shingle_words: int) -> Callable[[Column | str], Column]:
    """Return a UDF that computes a text's shingle counts and the parity bitmaps of its distinct shingles.

    The ``coarse`` bitmap has a fixed size, which is fastest to compare in Spark. Longer texts also get a ``fine`` one.
    """

    def build_sketch(hashes: np.ndarray, counts: np.ndarray) -> dict:
        n_words = 2 ** (int(counts.sum()) * _PARITY_BITS // 64).bit_length()
        fine = (
            _parity_bitmap(hashes, n_words)
            if n_words > _COARSE_WORDS
            else np.zeros(0, np.int64)
        )
        return {
            "distinct": len(hashes),
            "total": counts.sum(),
            "coarse": _parity_bitmap(hashes, _COARSE_WORDS),
            "fine": fine,
        }

    def sketch_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                build_sketch(*shingles)
                for shingles in weighted_shingles(texts, shingle_words)
            ]
        )

    return arrays.sliced_udf(
        lambda: sketch_texts,
        "distinct long, total long, coarse array<long>, fine array<long>",
    )


def _max_symmetric_difference(threshold: float, left: Column, right: Column) -> Column:
    """Return an upper bound on the distinct shingles two sketched texts can differ by and still reach ``threshold``.

    With total weights m and n, of which p and q are shared, the similarity is at most 1 / (m / p + n / q - 1). The
    unshared weight is smallest when each unshared shingle occurs once. Then q - p is fixed, and the minimum p is the
    root of a quadratic equation.
    """
    m = left["total"]
    n = right["total"]
    k = 1 + 1 / threshold
    distinct_diff = left["distinct"] - right["distinct"]
    scaled_diff = k * (n - m + distinct_diff)
    min_shared = (
        m + n - scaled_diff + sqrt((scaled_diff + m - n) ** 2 + 4.0 * m * n)
    ) / (2 * k)
    return 2 * (m - min_shared * (1 - _TOLERANCE)) - distinct_diff


def _folded_hamming_distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance of two bitmaps, XOR-folding one that is twice as long; 0 if it is longer still."""
    width = least(F.size(left), F.size(right))

    def add_word_distance(acc: Column, index: Column) -> Column:
        folded = coalesce(get(left, index + width), get(right, index + width), lit(0))
        return acc + bit_count(left[index].bitwiseXOR(right[index]).bitwiseXOR(folded))

    can_fold = (F.size(left) + F.size(right)).between(1, 3 * width)
    return when(
        can_fold, aggregate(sequence(lit(0), width - 1), lit(0), add_word_distance)
    ).otherwise(0)


def may_reach(threshold: float, left: Column, right: Column) -> Column:
    """Check from their parity sketches whether two texts could reach a similarity of ``threshold``.

    Shared shingles cancel out, so the Hamming distance never exceeds the number of unshared shingles and the filter
    has no false negatives.
    """
    max_diff = _max_symmetric_difference(threshold, left, right)
    left_bitmap = left["coarse"]
    right_bitmap = right["coarse"]
    return (
        (F.abs(left["distinct"] - right["distinct"]) <= max_diff)
        & (
            sum(
                bit_count(left_bitmap[i].bitwiseXOR(right_bitmap[i]))
                for i in range(_COARSE_WORDS)
            )
            <= max_diff
        )
        & (_folded_hamming_distance(left["fine"], right["fine"]) <= max_diff)
    )


@stored_result
def _find_duplicate_groups(
    docs: DataFrame, threshold: float, shingle_words: int, bands: int, band_size: int
) -> DataFrame:
    """For each document key with an exact or near duplicate, return its group's ``first`` key and its own ``n_rows``."""
    if not 0 < threshold <= 1 or min(shingle_words, bands, band_size) < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and all sizes at least 1."
        )

    @arrow_udf("boolean")
    def are_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        similarities = []
        for pairs in arrays.iter_slices(
            pa.record_batch([left, right], ["left", "right"]), right
        ):
            shingle_columns = (
                weighted_shingles(column, shingle_words) for column in pairs.columns
            )
            similarities += map(probability_jaccard, *shingle_columns)
        return pa.array(np.array(similarities) >= threshold - _TOLERANCE)

    texts = select_keyed_texts(docs).withColumn("text", make_valid_utf8("text"))
    hashed_docs = materialize(
        _compute_lsh_buckets(texts, shingle_words, bands, band_size)
    )
    key = struct(*DOCUMENT_KEY)
    exact_groups = hashed_docs.groupBy("digest", "buckets").agg(
        F.min(key).alias("key"), count("*").alias("copies")
    )
    distinct_docs = materialize(
        exact_groups.withColumn("node", monotonically_increasing_id())
    )

    members = find_collision_buckets(
        distinct_docs.select(explode("buckets").alias("bucket"), "node")
    )
    candidate_keys = distinct_docs.join(members, "node", "semi").select("node", "key.*")
    candidates = (
        texts.join(candidate_keys, DOCUMENT_KEY)
        .distinct()
        .withColumn("sketch", parity_sketches(shingle_words)("text"))
    )
    labels = connect(
        members, materialize(candidates), partial(may_reach, threshold), are_similar
    )

    labelled = distinct_docs.join(labels, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )
    groups = (
        labelled.groupBy("label")
        .agg(F.min("key").alias("first"), F.sum("copies").alias("size"))
        .filter("size > 1")
    )
    canonical_keys = lookup_join(labelled, groups, ["label"]).select("digest", "first")
    return (
        lookup_join(hashed_docs, canonical_keys, ["digest"])
        .groupBy(*DOCUMENT_KEY, "first")
        .agg(count("*").alias("n_rows"))
    )


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_size: int = 6,
) -> DataFrame:
    """Assign each row to a near-duplicate class, returning ``doc_id``, ``class_id`` and ``kept``.

    ``class_id`` is the smallest id in the row's connected component, and ``kept`` marks that canonical document.

    Documents match when their similarity is at least ``threshold``. Case and differences in ASCII whitespace are
    ignored, so empty and blank texts are duplicates of each other. Rows with a null text or id never match and are
    kept. Duplicate rows get the same result, and ties between matching texts with the same id are broken by hash.
    """
    keys = docs.select(col("doc_id").cast("long"), xxhash64("text").alias("text_hash"))
    return keys.join(
        _find_duplicate_groups(docs, threshold, shingle_words, bands, band_size),
        DOCUMENT_KEY,
        "left",
    ).selectExpr(
        "doc_id",
        "coalesce(first.doc_id, doc_id) AS class_id",
        "coalesce(first = (doc_id, text_hash), true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_size: int = 6,
) -> DataFrame:
    """Return the canonical row of each class from :func:`near_duplicate_classes`, unchanged and exactly once."""
    groups = _find_duplicate_groups(docs, threshold, shingle_words, bands, band_size)
    rows = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    is_canonical = col("first") == struct(*DOCUMENT_KEY)
    is_duplicate_key = col("n_rows") > 1
    deduplicated = rows.join(
        groups.filter(~is_canonical | is_duplicate_key), DOCUMENT_KEY, "anti"
    )
    duplicate_keys = groups.filter(is_canonical & is_duplicate_key)
    if not duplicate_keys.isEmpty():
        canonical_row = min_by("row", to_json("row")).alias("row")
        deduplicated = deduplicated.unionByName(
            rows.join(duplicate_keys, DOCUMENT_KEY, "semi")
            .groupBy(*DOCUMENT_KEY)
            .agg(canonical_row)
        )
    return deduplicated.select("row.*")
