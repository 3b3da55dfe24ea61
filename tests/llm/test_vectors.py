"""Test that embedding near-deduplication and top-k search match brute force, with one tile or many."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from feedtrace.llm import embedding_dedup, queries
from feedtrace.llm.embedding_dedup import link_embeddings
from feedtrace.llm.queries_sql import EMBEDDING_COMPONENTS, TOP_INNER_PRODUCTS
from feedtrace.llm.top_k import top_inner_products
from tests.llm.corpora import (
    create_embeddings_df,
    label_connected_components,
    collect_row_counts,
    query_duckdb_row_counts,
)

VECTOR_DIM = 8
EDGE_CASE_VECTORS = [
    (900, None),
    (901, []),
    (902, [0.0] * VECTOR_DIM),
    (903, [0.0, -0.0] * 4),
    (904, [1.0, None] * 4),
    (905, [1.0, math.nan] * 4),
    (906, [1.0, -math.inf] * 4),
    (907, [1.0, 2.0]),
    (908, [1.0, 2.0] + [0.0] * 6),
    (909, [1.0, 2.0] + [-0.0] * 6),
    *[(910, [0.5] * VECTOR_DIM)] * 2,
    (910, [-0.5] * VECTOR_DIM),
    (911, [1e200] * VECTOR_DIM),
    (912, [1e-200] * VECTOR_DIM),
    (None, [0.5] * VECTOR_DIM),
]


def is_valid_vector_row(vec_id, vector) -> bool:
    return (
        vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    )


def make_clustered_vectors() -> list[tuple]:
    """Generate loose clusters, many near duplicates, exact duplicates, a long chain along a circle, and edge cases."""
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(40, VECTOR_DIM))
    loose_clusters = centroids[rng.integers(40, size=300)] + rng.normal(
        scale=0.25, size=(300, VECTOR_DIM)
    )
    near_duplicates = centroids[0] + rng.normal(scale=0.01, size=(250, VECTOR_DIM))
    chain = [[0.0] * 6 + [math.cos(step / 4), math.sin(step / 4)] for step in range(22)]
    vectors = np.vstack([loose_clusters, near_duplicates, [centroids[1]] * 30, chain])
    return (
        list(zip(rng.permutation(len(vectors)).tolist(), vectors.tolist(), strict=True))
        + EDGE_CASE_VECTORS
    )


def brute_force_links(rows: list[tuple], threshold: float) -> Counter:
    valid_rows = [row for row in rows if is_valid_vector_row(*row) and any(row[1])]
    unit_vectors = np.array(
        [
            np.pad(vector, (0, VECTOR_DIM - len(vector))) / math.hypot(*vector)
            for _, vector in valid_rows
        ]
    )
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    nodes = [(vec_id, index) for index, (vec_id, _) in enumerate(valid_rows)]
    labels = label_connected_components(
        nodes, ((nodes[a], nodes[b]) for a, b in np.argwhere(adjacency))
    )
    component_rows = [
        (i, adjacency[index].sum(), labels[i, index][0], labels[i, index][0] == i)
        for i, index in nodes
    ]
    return Counter(
        component_rows
        + [
            (i, 0, i, True)
            for i, vector in rows
            if not (is_valid_vector_row(i, vector) and any(vector))
        ]
    )


@pytest.mark.parametrize(
    ("threshold", "tile_rows"), [(0.95, 10_000), (0.95, 50), (0.7, 200)]
)
def test_links_and_components_match_brute_force(spark, threshold, tile_rows):
    rows = make_clustered_vectors()
    result_df = link_embeddings(
        create_embeddings_df(spark, rows), threshold, tile_rows * VECTOR_DIM
    )
    assert collect_row_counts(result_df) == brute_force_links(rows, threshold)


def test_tile_size_scales_with_vector_count_up_to_task_limit():
    sizes = [
        embedding_dedup._choose_tile_size(count, most_rows=65_536, cores=6)
        for count in (0, 10_000, 250_000, 10**9)
    ]
    assert sizes == [1, 2500, 62_500, 65_536]


def test_cosine_similarity_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0.0]), (2, [4.0, 3.0]), (3, [4.0, -3.000001])]
    assert collect_row_counts(
        link_embeddings(create_embeddings_df(spark, rows), 0.8)
    ) == Counter([(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)])


def brute_force_search(
    query_rows: list[tuple], candidate_rows: list[tuple], k: int
) -> Counter:
    def quantize(rows):
        distinct_rows = {
            (vec_id, tuple(vector))
            for vec_id, vector in rows
            if is_valid_vector_row(vec_id, vector)
        }
        return [
            (vec_id, [math.floor(256 * x) for x in vector])
            for vec_id, vector in distinct_rows
        ]

    hits_by_query = {}
    candidates = quantize(candidate_rows)
    for query_id, query in quantize(query_rows):
        scores = (
            (sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in candidates
            if i != query_id
        )
        hits_by_query.setdefault(query_id, []).extend(
            (-max(min(score, 2**63 - 1), -(2**63)), i) for score, i in scores
        )
    return Counter(
        (query_id, rank, vec_id, -score)
        for query_id, hits in hits_by_query.items()
        for rank, (score, vec_id) in enumerate(sorted(hits)[:k], 1)
    )


@pytest.mark.parametrize("block_rows", [10_000, 40])
def test_search_matches_brute_force(spark, block_rows):
    candidate_rows = make_clustered_vectors()
    query_rows = candidate_rows[::9] + EDGE_CASE_VECTORS
    result_df = top_inner_products(
        create_embeddings_df(spark, query_rows),
        create_embeddings_df(spark, candidate_rows),
        5,
        256,
        block_rows * VECTOR_DIM,
    )
    assert collect_row_counts(result_df) == brute_force_search(
        query_rows, candidate_rows, 5
    )


def test_search_returns_all_candidates_when_fewer_than_k(spark):
    vectors_df = create_embeddings_df(spark, [(1, [1.0]), (2, [-0.001])])
    assert collect_row_counts(top_inner_products(vectors_df, vectors_df, 5)) == Counter(
        [(1, 1, 2, -256), (2, 1, 1, -256)]
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = create_embeddings_df(spark, [])
    single_row_df = create_embeddings_df(spark, [(1, [1.0])])
    for result_df in (
        link_embeddings(empty_df),
        top_inner_products(empty_df, single_row_df, 5),
        top_inner_products(single_row_df, empty_df, 5),
    ):
        assert result_df.collect() == []


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.embedding_dedup, EMBEDDING_COMPONENTS),
        (queries.top_k_search, TOP_INNER_PRODUCTS),
    ],
    ids=["embedding_dedup", "top_k_search"],
)
def test_queries_match_reference_sql(spark, sample_dir, query, sql):
    assert collect_row_counts(query(spark, sample_dir)) == query_duckdb_row_counts(
        sample_dir, sql
    )
