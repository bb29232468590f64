"""DuckDB reference queries for the exact search jobs, using brute-force pairwise scoring."""

from wordahead.plans.examples_sql import build_encodings_cte
from wordahead.plans.vocabulary_sql import VOCABULARY_CTE


def finite(vector: str) -> str:
    """Build a SQL predicate that checks whether every element of a list is finite."""
    return f"len(list_filter({vector}, lambda x: isfinite(x))) = len({vector})"


def cosine_similarity_expr(left: str, right: str) -> str:
    """Build a double-precision cosine similarity expression, null if either vector is zero."""
    a, b = f"{left}::DOUBLE[]", f"{right}::DOUBLE[]"
    norm_product = (
        f"sqrt(list_inner_product({a}, {a})) * sqrt(list_inner_product({b}, {b}))"
    )
    return f"list_inner_product({a}, {b}) / nullif({norm_product}, 0)"


def build_scores_cte(queries_sql: str, embeddings_table: str = "token_vectors") -> str:
    """Build CTEs ending in ``scores`` from a SQL query that returns ``(query_id, vector, k)``."""
    return f"""
queries AS MATERIALIZED ({queries_sql}),
scores AS (
    SELECT query_id, token_id, {cosine_similarity_expr("vector", "embedding")} AS score,
           coalesce(-round(score * 1e9), 2e9)::BIGINT AS distance
    FROM queries JOIN {embeddings_table} ON len(vector) = len(embedding)
)"""


def build_neighbors_cte(
    queries_sql: str, embeddings_table: str = "token_vectors"
) -> str:
    """Build CTEs ending in ``neighbors``: ``k`` nearest tokens per query, after the top match."""
    return f"""{build_scores_cte(queries_sql, embeddings_table)},
neighbors AS (
    SELECT query_id, token_id AS neighbor_id, score,
           (row_number() OVER (PARTITION BY query_id ORDER BY distance, token_id) - 1)::INTEGER
               AS rank
    FROM scores JOIN queries USING (query_id)
    QUALIFY rank BETWEEN 1 AND k
)"""


VECTOR_REQUESTS_SQL = f"""
SELECT request_id AS query_id, query_vector AS vector, k FROM neighbor_requests
WHERE len(query_vector) = 10 AND {finite("query_vector")}"""

TOKEN_REQUESTS_SQL = """
SELECT request_id AS query_id, embedding::DOUBLE[] AS vector, 5 AS k
FROM neighbor_requests JOIN token_vectors USING (token_id)"""

_PROBE_VECTORS_CTE = f"""
{build_encodings_cte("SELECT unnest([word_a, word_b, word_c, word_d]) AS word FROM word_probes")},
probe_words AS (
    SELECT word, token_id, embedding::DOUBLE[] AS vector
    FROM encodings JOIN token_vectors USING (token_id)
)"""

NEAREST_TO_VECTOR_SQL = f"""
WITH {build_neighbors_cte(VECTOR_REQUESTS_SQL)}
SELECT query_id AS request_id, rank, neighbor_id AS token_id, score FROM neighbors
"""

NEAREST_TO_TOKEN_SQL = f"""
WITH {build_neighbors_cte(TOKEN_REQUESTS_SQL)}
SELECT query_id AS request_id, rank, neighbor_id, score FROM neighbors
"""

SCORE_SUMMARIES_SQL = f"""
WITH {build_scores_cte(VECTOR_REQUESTS_SQL)}
SELECT query_id AS request_id, count(score) AS scored, min(score) AS min_score,
       max(score) AS max_score, avg(score) AS mean_score, stddev_pop(score) AS stddev_score
FROM scores GROUP BY query_id
"""

VOCABULARY_NEIGHBORS_SQL = f"""
WITH RECURSIVE {VOCABULARY_CTE},
used AS MATERIALIZED (
    SELECT token_id, embedding FROM token_words JOIN token_vectors USING (token_id)
), {build_neighbors_cte("SELECT token_id AS query_id, embedding AS vector, 5 AS k FROM used", "used")}
SELECT query_id AS token_id, own.top_word AS word, rank, neighbor_id,
       other.top_word AS neighbor_word, score
FROM neighbors
JOIN token_words own ON own.token_id = query_id
JOIN token_words other ON other.token_id = neighbor_id
"""

NEIGHBOR_GRAPH_SQL = f"""
WITH usable AS MATERIALIZED (
    SELECT vec_id AS token_id, embedding FROM embeddings
    WHERE len(embedding) > 0 AND {finite("embedding")}
), {build_neighbors_cte("SELECT token_id AS query_id, embedding AS vector, 5 AS k FROM usable", "usable")}
SELECT query_id AS vec_id, rank, neighbor_id, score FROM neighbors
"""

WORD_SIMILARITY_SQL = f"""
WITH RECURSIVE {_PROBE_VECTORS_CTE},
rated AS (
    SELECT suite, rating, round({cosine_similarity_expr("a.vector", "b.vector")}, 9) AS cosine
    FROM word_probes JOIN probe_words a ON a.word = word_a JOIN probe_words b ON b.word = word_b
    WHERE isfinite(rating)
), ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY suite ORDER BY cosine)
               + (count(*) OVER (PARTITION BY suite, cosine) - 1) / 2 AS cosine_rank,
           rank() OVER (PARTITION BY suite ORDER BY rating)
               + (count(*) OVER (PARTITION BY suite, rating) - 1) / 2 AS rating_rank
    FROM rated WHERE cosine IS NOT NULL
    UNION ALL
    SELECT *, NULL, NULL FROM rated WHERE cosine IS NULL
)
SELECT suite, count(*) AS pairs, count(cosine) AS scored,
       nullif(corr(cosine, rating), 'NaN'::DOUBLE) AS pearson,
       nullif(corr(cosine_rank, rating_rank), 'NaN'::DOUBLE) AS spearman
FROM ranked GROUP BY suite
"""

ANALOGY_RANKS_SQL = f"""
WITH RECURSIVE {_PROBE_VECTORS_CTE},
analogies AS (
    SELECT probe_id AS query_id, d.token_id AS expected,
           [a.token_id, b.token_id, c.token_id] AS given,
           list_transform(range(1, 11), lambda i: b.vector[i] - a.vector[i] + c.vector[i]) AS vector
    FROM word_probes
    JOIN probe_words a ON a.word = word_a JOIN probe_words b ON b.word = word_b
    JOIN probe_words c ON c.word = word_c JOIN probe_words d ON d.word = word_d
), {build_scores_cte("FROM analogies")},
candidates AS (
    SELECT query_id, token_id, score, expected,
           row_number() OVER (PARTITION BY query_id ORDER BY distance, token_id) AS place
    FROM scores JOIN queries USING (query_id) WHERE NOT list_contains(given, token_id)
)
SELECT query_id AS probe_id, max(token_id) FILTER (place = 1) AS best_token_id,
       max(score) FILTER (place = 1) AS best_score,
       max(place) FILTER (token_id = expected) AS expected_rank,
       coalesce(expected_rank = 1, false) AS solved
FROM candidates GROUP BY query_id
"""
