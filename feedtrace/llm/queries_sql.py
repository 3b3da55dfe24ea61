"""DuckDB reference SQL for the embedding queries, using brute-force pairwise comparison."""

_FINITE_VECTORS = """
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
"""

EMBEDDING_COMPONENTS = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    {_FINITE_VECTORS} AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a, usable b
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.95
), reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION
    SELECT links.other, origin FROM reached JOIN links USING (vec_id) WHERE origin < links.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(origin) AS component_id, vec_id = min(origin) AS kept
FROM reached GROUP BY vec_id
"""

TOP_INNER_PRODUCTS = f"""
WITH quantised AS MATERIALIZED (
    SELECT vec_id, list_transform(vector, lambda x: floor(256 * x)) AS vector FROM ({_FINITE_VECTORS})
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM quantised q, quantised c WHERE q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""
