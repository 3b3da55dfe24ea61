"""Exact near-duplicate detection for embeddings, using PCA-ordered tiled comparison.

Unit vectors are rotated onto their principal axes, which preserves cosine similarity and concentrates most of it in
the leading dimensions. Vectors are partitioned into tiles along the first axis and compared only with tiles close
enough on that axis to contain a match. Within a tile pair, dot products are accumulated one block of dimensions at a
time. The remainder of a dot product is bounded by the product of the two suffix norms, and a vector is pruned once
that bound shows it cannot reach the threshold.

Every link is found without materializing the full edge list: identical vectors are deduplicated first, and a task
emits only each vector's link count and one edge to the root of its local component. If vectors are spread uniformly
over all directions, the first axis prunes few pairs and the computation is quadratic, as in any exact method. Each
vector is then shuffled once per tile, so there are only as many tiles as needed to keep all cores busy and to fit a
tile pair in a task's memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    exists,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    xxhash64,
)

from feedtrace.llm.batches import lengths_to_offsets
from feedtrace.llm.vectors import as_matrix, is_finite_vector
from feedtrace.operators.components import connected_components
from feedtrace.operators.skew import lookup_join
from feedtrace.workspace import Snapshot, materialize, stored_result

# Maximum vector components per tile: 65,536 vectors of 64 dimensions. A task needs about 300 MB for two such tiles.
_TILE_COMPONENTS = 2**22
_TILE_PAIRS_PER_CORE = 2
# Number of equal-width bins (strips) along the first axis, from -1 to 1.
_STRIPS = 256
# Number of dimension blocks. The pruning bound is checked after each one.
_STRETCHES = 4
# Side length of a dot product submatrix that fits in the CPU cache.
_PATCH = 384
# Far larger than the rounding error of a bound, so that borderline pairs are never pruned.
_TOLERANCE = 1e-9


def _rescale_vectors(
    vectors: pa.Array | pa.ChunkedArray, n_dims: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors, losslessly rescaled so that their squares neither overflow nor underflow, and their norms."""
    matrix = as_matrix(vectors, n_dims)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1, keepdims=True)


def _principal_axes(vectors: DataFrame, n_dims: int) -> np.ndarray:
    """Return the eigenvectors of the unit vectors' second-moment matrix as columns, by descending eigenvalue."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((n_dims, n_dims))
        for batch in batches:
            unit_vectors = np.divide(*_rescale_vectors(batch["embedding"], n_dims))
            moments += unit_vectors.T @ unit_vectors
        yield pa.record_batch(
            {"cell": np.flatnonzero(moments), "moment": moments[moments != 0]}
        )

    partial_moments = vectors.select("embedding").mapInArrow(
        compute_moments, "cell long, moment double"
    )
    cells, sums = partial_moments.groupBy("cell").sum("moment").toArrow().columns
    matrix = np.zeros((n_dims, n_dims))
    matrix.flat[cells.to_numpy()] = sums.to_numpy()
    return np.linalg.eigh(matrix).eigenvectors[:, ::-1].copy()


def _choose_tile_size(n_vectors: int, most_rows: int, cores: int) -> int:
    """Return the largest tile size that fits in a task and still yields enough tile pairs for every core."""
    return max(
        min(ceil(n_vectors / isqrt(2 * _TILE_PAIRS_PER_CORE * cores)), most_rows), 1
    )


def _replicate_to_tile_pairs(
    vectors: DataFrame, first_axis: np.ndarray, threshold: float, tile_rows: int
) -> DataFrame:
    """Replicate each vector to every tile pair (``low``, ``high``) that could contain a match for it."""

    @arrow_udf("int")
    def assign_strip(embeddings: pa.Array) -> pa.Array:
        projections = (
            np.divide(*_rescale_vectors(embeddings, len(first_axis))) @ first_axis
        )
        return pa.array(
            ((projections + 1) * _STRIPS / 2).astype(np.int32).clip(0, _STRIPS - 1)
        )

    binned = materialize(vectors.withColumn("strip", assign_strip("embedding")))
    strip_counts = dict(binned.groupBy("strip").count().collect())
    offsets = lit(
        lengths_to_offsets([strip_counts.get(strip, 0) for strip in range(_STRIPS)])
    )
    radius = int(np.sqrt(2 - 2 * threshold + _TOLERANCE) * _STRIPS / 2) + 1
    strip = col("strip")
    position = offsets[strip] + pmod(
        xxhash64("node"), offsets[strip + 1] - offsets[strip]
    )
    start = offsets[greatest(strip - radius, lit(0))]
    end = offsets[least(strip + radius + 1, lit(_STRIPS))]
    candidate_tile = explode(
        sequence(floor(start / tile_rows), floor((end - 1) / tile_rows))
    )
    replicated = binned.select(
        "*", floor(position / tile_rows).alias("tile"), candidate_tile.alias("partner")
    )
    return replicated.selectExpr(
        "node",
        "copies",
        "embedding",
        "tile",
        "least(tile, partner) AS low",
        "greatest(tile, partner) AS high",
    )


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the components of each (left, right) index pair in place, with full path compression."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents


class _SimilarityMatcher:
    """Finds the vector pairs within one task whose cosine similarity meets the threshold."""

    def __init__(self, vectors: pa.ChunkedArray, axes: np.ndarray, threshold: float):
        self._threshold = threshold
        self._vectors, self._norms = _rescale_vectors(vectors, len(axes))
        rotated = (self._vectors / self._norms) @ axes
        bounds = np.unique(np.linspace(0, len(axes), _STRETCHES + 1).astype(int))
        self._stretches = [
            (rotated[:, a:b].copy(), np.linalg.norm(rotated[:, b:], axis=1))
            for a, b in pairwise(bounds)
        ]

    def links(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the endpoints of every link between the vector indices in ``rows`` and ``columns``."""
        products = np.zeros((len(rows), len(columns)))
        for dim_block, suffix_norms in self._stretches:
            products += dim_block[rows] @ dim_block[columns].T
            is_candidate = (
                products + np.outer(suffix_norms[rows], suffix_norms[columns])
                >= self._threshold - _TOLERANCE
            )
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            rows = rows[row_mask]
            columns = columns[column_mask]
            products = products[row_mask][:, column_mask]
            if not len(rows):
                return rows, columns
        similarities = (
            self._vectors[rows]
            @ self._vectors[columns].T
            / (self._norms[rows] * self._norms[columns].T)
        )
        left, right = np.nonzero(similarities >= self._threshold)
        return rows[left], columns[right]


def _compare_tiles(tiles: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    """Return the number of linked rows and the local component ``root`` for each linked vector in a tile pair."""
    nodes, copies, tile, low, high = (
        tiles[name].to_numpy() for name in ("node", "copies", "tile", "low", "high")
    )
    matcher = _SimilarityMatcher(tiles["embedding"], axes, threshold)
    is_same_tile = low[0] == high[0]
    rows = np.flatnonzero(tile == low)
    columns = np.flatnonzero(tile == high)
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for row in range(0, len(rows), _PATCH):
        for column in range(row if is_same_tile else 0, len(columns), _PATCH):
            left, right = matcher.links(
                rows[row : row + _PATCH], columns[column : column + _PATCH]
            )
            if is_same_tile:
                left, right = left[left < right], right[left < right]
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            _union_components(roots, left, right)
    return pa.table({"node": nodes, "links": link_counts, "root": nodes[roots]}).filter(
        link_counts > 0
    )


@stored_result
def link_embeddings(
    vectors: DataFrame, threshold: float = 0.95, tile_components: int = _TILE_COMPONENTS
) -> DataFrame:
    """Link rows whose double-precision cosine similarity is at least ``threshold``. Return one row per input row.

    ``n_links`` is the number of other rows linked directly, ``component_id`` is the smallest ``vec_id`` in the row's
    connected component, and ``kept`` is true if that is the row's own id. Rows with a null id, a null or zero vector,
    or a null or non-finite element are never linked and are always kept. Shorter vectors are zero-padded. Duplicate
    rows link to each other. ``tile_components`` bounds task memory and only affects performance.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    rows = vectors.select(col("vec_id").cast("long"), "embedding")
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite_vector("embedding")
        & exists("embedding", lambda x: x != 0)
    )
    valid_rows = rows.filter(is_valid)
    deduped = valid_rows.groupBy("embedding").agg(
        F.min("vec_id").alias("first_id"), count("*").alias("copies")
    )
    distinct = Snapshot(
        deduped.withColumn("node", monotonically_increasing_id()),
        width=F.max(size("embedding")),
    )
    n_dims = distinct.totals["width"] or 1

    axes = _principal_axes(distinct.rows, n_dims)
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    tile_rows = _choose_tile_size(distinct.count, tile_components // n_dims, cores)
    matches = materialize(
        _replicate_to_tile_pairs(distinct.rows, axes[:, 0], threshold, tile_rows)
        .groupBy("low", "high")
        .applyInArrow(
            lambda tiles: _compare_tiles(tiles, axes, threshold),
            "node long, links long, root long",
        )
    )
    labels = connected_components(
        distinct.rows, matches.selectExpr("node AS src", "root AS dst")
    )
    labelled = distinct.rows.join(labels, "node")
    components = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    embedding_lookup = lookup_join(
        labelled.join(link_counts, "node", "left"), components, ["label"]
    )

    valid_results = lookup_join(valid_rows, embedding_lookup, ["embedding"]).selectExpr(
        "vec_id", "copies - 1 + zeroifnull(links) AS n_links", "component_id"
    )
    invalid_results = rows.filter(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return valid_results.unionByName(invalid_results).withColumn(
        "kept", expr("vec_id <=> component_id")
    )
