"""Exact top-k inner-product search by exhaustive term-at-a-time accumulation.

Components are quantised to integers, so scores and ties are exact. Each dimension is treated as a term. A task builds
an inverted index over one block of candidates and reads one block of queries as sparse rows. Each query term
scatter-adds its weighted postings into a dense score array, and a partial sort selects the top k. The per-block results
are then merged. Neither side is broadcast or collected, and task memory is independent of the size of either.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from feedtrace.llm.vectors import BLOCK_COMPONENTS, as_matrix, is_finite_vector
from feedtrace.workspace import Snapshot, stored_result

_LONG = np.iinfo(np.int64)
# Block pairs are compute-heavy relative to their size in bytes, so use one task per pair up to this limit.
_MAX_TASKS = 100_000


def _quantise(
    queries: np.ndarray, candidates: np.ndarray, scale: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``floor(scale * x)`` as int64, or as Python integers if a score could overflow int64."""
    with np.errstate(over="ignore"):
        left, right = (
            np.nan_to_num(np.floor(scale * matrix)) for matrix in (queries, candidates)
        )
        fits_int64 = (
            np.abs(left).max(initial=1) * np.abs(right).max(initial=1) * left.shape[1]
            < 2.0**62
        )
    to_integers = (
        (lambda matrix: matrix.astype(np.int64))
        if fits_int64
        else np.frompyfunc(int, 1, 1)
    )
    return to_integers(left), to_integers(right)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > threshold), np.flatnonzero(scores == threshold)]
    )[:k]


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, scale: float, n_dims: int
) -> pa.Table:
    candidates = candidates.sort_by("vec_id")
    candidate_ids = candidates["vec_id"].to_numpy()
    query_matrix, candidate_matrix = _quantise(
        *(as_matrix(table["embedding"], n_dims) for table in (queries, candidates)),
        scale,
    )
    postings = [
        (indices := np.flatnonzero(term), term[indices]) for term in candidate_matrix.T
    ]
    hits = [np.zeros((3, 0), np.int64)]
    for query_id, query in zip(queries["vec_id"].to_numpy(), query_matrix, strict=True):
        scores = np.zeros(len(candidate_ids), candidate_matrix.dtype)
        for term in np.flatnonzero(query):
            indices, weights = postings[term]
            np.add.at(scores, indices, query[term] * weights)
        scores = scores.clip(_LONG.min, _LONG.max).astype(np.int64)
        eligible_indices = np.flatnonzero(candidate_ids != query_id)
        top_indices = eligible_indices[_top_k_indices(scores[eligible_indices], k)]
        hits.append(
            np.stack(
                [
                    np.full(len(top_indices), query_id),
                    candidate_ids[top_indices],
                    scores[top_indices],
                ]
            )
        )
    return pa.table(list(np.hstack(hits)), ["query_id", "vec_id", "score"])


def _snapshot_valid_vectors(vectors: DataFrame) -> Snapshot:
    rows = vectors.select(col("vec_id").cast("long"), "embedding")
    valid_rows = rows.filter(col("vec_id").isNotNull() & is_finite_vector("embedding"))
    return Snapshot(valid_rows.distinct(), width=zeroifnull(F.max(size("embedding"))))


def _assign_block(n_blocks: int) -> Column:
    return pmod(xxhash64("vec_id", "embedding"), lit(n_blocks)).cast("int")


def _explode_all_blocks(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))


@stored_result
def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: float = 256,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    The score is the inner product after quantising each component ``x`` to ``floor(scale * x)``, clamped to the range
    of a long. Ties are broken by smallest ``vec_id``, and a query never matches its own id. Rows with a null id, a null
    vector or a null or non-finite component are ignored. Shorter vectors are zero-padded. Duplicate rows are dropped,
    and different query vectors with the same id share one ranking.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    query_snapshot = _snapshot_valid_vectors(queries)
    candidate_snapshot = _snapshot_valid_vectors(candidates)
    n_dims = max(query_snapshot.totals["width"], candidate_snapshot.totals["width"], 1)
    n_query_blocks, n_candidate_blocks = (
        side.count * n_dims // block_components + 1
        for side in (query_snapshot, candidate_snapshot)
    )

    def group_by_block_pair(
        df: DataFrame, query_block: Column, candidate_block: Column
    ):
        keyed = df.select(
            "*",
            query_block.alias("query_block"),
            candidate_block.alias("candidate_block"),
        )
        n_partitions = min(n_query_blocks * n_candidate_blocks, _MAX_TASKS)
        return keyed.repartition(
            n_partitions, "query_block", "candidate_block"
        ).groupBy("query_block", "candidate_block")

    hits = (
        group_by_block_pair(
            query_snapshot.rows,
            _assign_block(n_query_blocks),
            _explode_all_blocks(n_candidate_blocks),
        )
        .cogroup(
            group_by_block_pair(
                candidate_snapshot.rows,
                _explode_all_blocks(n_query_blocks),
                _assign_block(n_candidate_blocks),
            )
        )
        .applyInArrow(
            lambda left, right: _search_block(left, right, k, scale, n_dims),
            "query_id long, vec_id long, score long",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
