"""Tests for embedding lookups and exact search, with and without broadcasting the matrix."""

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tests import brute_force as plain
from tests.support import assert_same_rows
from wordahead.operators.embeddings import TokenVectors
from wordahead.operators.neighbors import CosineSearch, find_all_neighbors
from wordahead.runtime import create_local_df

EMBEDDINGS_SCHEMA = "token_id long, embedding array<float>"
WINDOWS_SCHEMA = "id long, context array<long>, target long"
SPARSE_ID_ROWS = [(1, [1.0, 2.0]), (2, [3.0, 4.0]), (4, [5.0, 6.0]), (9, [7.0, 8.0])]


@pytest.fixture(params=["broadcast", "joined"])
def vectors(request, spark, limit_broadcasts):
    if request.param == "joined":
        limit_broadcasts(1)
    return TokenVectors(create_local_df(spark, SPARSE_ID_ROWS, EMBEDDINGS_SCHEMA))


@pytest.fixture(scope="module")
def matrix():
    """Synthetic vectors: a third are identical, and some are zero or differ only in their low-order bits."""
    rng = np.random.default_rng(3)
    near_duplicates = [0.3, -0.7, 0.2] + 1e-7 * rng.normal(size=(60, 3))
    rows = [
        rng.normal(size=(330, 3)),
        [[1, 2, 2]] * 200,
        np.zeros((10, 3)),
        near_duplicates,
    ]
    return rng.permutation(np.vstack(rows)).astype(np.float32).astype(np.float64)


@pytest.fixture(params=["broadcast", "tiled"])
def search(request, spark, limit_broadcasts, matrix):
    if request.param == "tiled":
        limit_broadcasts(1500)
    search = CosineSearch(
        create_local_df(spark, enumerate(matrix.tolist()), EMBEDDINGS_SCHEMA)
    )
    assert (search.blocks is None) == (request.param == "tiled")
    return search


@pytest.fixture(scope="module")
def queries(matrix):
    return np.vstack(
        [matrix[:60], np.random.default_rng(4).normal(size=(60, 3)), np.zeros((1, 3))]
    )


def test_embed_windows_transposes_context_vectors(spark, vectors):
    windows_df = create_local_df(spark, [(0, [1, 2, 4], 9)] * 2, WINDOWS_SCHEMA)
    expected = [(0, [[1.0, 3.0, 5.0], [2.0, 4.0, 6.0]], [7.0, 8.0])] * 2
    assert_same_rows(vectors.embed_windows(windows_df, window_size=4), expected)


def test_embed_sequences_preserves_order_and_duplicates(spark, vectors):
    rows = [(0, [9, 1, 9]), (0, [9, 1, 9]), (1, []), (2, None)]
    actual_df = vectors.embed_sequences(
        create_local_df(spark, rows, "id long, tokens array<long>")
    )
    assert_same_rows(
        actual_df,
        [
            (row_id, tokens and [dict(SPARSE_ID_ROWS)[t] for t in tokens])
            for row_id, tokens in rows
        ],
    )


def test_token_with_missing_embedding_is_not_silently_dropped(spark, vectors):
    windows_df = create_local_df(
        spark, [(0, [1, 3], 9), (1, [1, 2], 4), (2, [1, 2], None)], WINDOWS_SCHEMA
    )
    assert [
        row.id for row in vectors.known_windows(windows_df, window_size=3).collect()
    ] == [1]
    unknown_token_df = windows_df.filter("id = 0")
    sequences_df = unknown_token_df.select(col("context").alias("tokens"))
    for embedded_df in (
        vectors.embed_windows(unknown_token_df, 3),
        vectors.embed_sequences(sequences_df),
    ):
        with pytest.raises(PySparkException, match="no vector for token 3"):
            embedded_df.collect()


@pytest.mark.parametrize("rows", [[], [(0, [1.0]), (1, [1.0, 2.0])]])
def test_rejects_empty_table_or_mismatched_dimensions(spark, rows):
    with pytest.raises(ValueError, match="pretrained vectors"):
        TokenVectors(create_local_df(spark, rows, EMBEDDINGS_SCHEMA))


@pytest.mark.parametrize("skip_best", [True, False])
@pytest.mark.parametrize("counts", [(1, 5), (3, 250, 2**31 - 1)])
def test_nearest(spark, search, matrix, queries, skip_best, counts):
    rows, expected = [], []
    for query_id, query in enumerate(queries):
        k, (ranked_ids, cosines) = counts[query_id % len(counts)], plain.rank_by_cosine(
            matrix, query
        )
        rows.append((query_id, (query * 2.0 ** (900 * (query_id % 3 - 1))).tolist(), k))
        for rank, token in enumerate(ranked_ids[skip_best:][:k].tolist(), 1):
            expected.append((query_id, rank, token, plain.nan_to_none(cosines[token])))
    queries_df = create_local_df(spark, rows, "id long, vector array<double>, k int")
    assert_same_rows(search.nearest(queries_df, skip_best), expected, 1e-14)


def test_rank_targets(spark, search, matrix, queries):
    rows, expected = [], []
    for query_id, query in enumerate(queries):
        (ranked_ids, cosines), target = (
            plain.rank_by_cosine(matrix, query),
            4 * query_id,
        )
        excluded, score = [int(t) for t in ranked_ids if t != target][
            :2
        ], plain.nan_to_none(cosines[target])
        rows.append((query_id, target, score, query.tolist(), excluded))
        candidates = [token for token in ranked_ids if token not in excluded]
        expected.append((query_id, target, score, 1 + candidates.index(target)))
    schema = "id long, target long, target_score double, vector array<double>, excluded array<long>"
    assert_same_rows(
        search.rank_targets(create_local_df(spark, rows, schema)), expected
    )


def test_describe_scores(spark, search, matrix, queries):
    expected = []
    for query_id, query in enumerate(queries):
        cosines = plain.rank_by_cosine(matrix, query)[1]
        scores = cosines[~np.isnan(cosines)]
        summary = [
            f(scores) if len(scores) else None
            for f in (np.min, np.max, np.mean, np.std)
        ]
        expected.append((query_id, len(scores), *summary))
    queries_df = create_local_df(
        spark, enumerate(queries.tolist()), "id long, vector array<double>"
    )
    assert_same_rows(search.describe_scores(queries_df), expected)


def test_token_can_be_its_own_neighbor_when_scores_tie(spark):
    embeddings_df = create_local_df(
        spark,
        enumerate([[1.0, 0.0], [2.0, 0.0], [3.0, 4.0], [0.0, 0.0]]),
        EMBEDDINGS_SCHEMA,
    )
    actual_df = find_all_neighbors(embeddings_df).filter("token_id = 1")
    assert_same_rows(actual_df, [(1, 1, 1, 1.0), (1, 2, 2, 0.6), (1, 3, 3, None)])
