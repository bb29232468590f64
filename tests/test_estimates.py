"""Tests that approximate jobs stay within their error bounds relative to exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import concat, lit

from tests import brute_force as plain
from tests.brute_force import LocalTables
from tests.support import assert_same_rows, run_sql
from wordahead.operators.clustering import ApproximateSearch, fit_spherical_kmeans
from wordahead.operators.embeddings import TokenVectors
from wordahead.operators.vocabulary import find_frequent_words
from wordahead.plans import neighbors, telemetry, vocabulary
from wordahead.plans.neighbors_sql import NEAREST_TO_VECTOR_SQL
from wordahead.plans.vocabulary_sql import EXACT_VOCABULARY_SIZES_SQL


def load_unit_vectors(data_dir: str) -> np.ndarray:
    vectors = LocalTables(data_dir).vectors
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-300)


def assert_frequent_words(rows: list, counts: Counter) -> None:
    total = counts.total()
    assert {word for word, n in counts.items() if n > total / 1000} <= {
        row.word for row in rows
    }
    for row in rows:
        assert row.total_words == total and counts[row.word] >= total / 2000
        assert abs(row.frequency - counts[row.word]) <= total / 2000


def test_vocabulary_size(spark, any_tables):
    exact_by_book = {
        row["book_id"]: row
        for row in run_sql(any_tables, EXACT_VOCABULARY_SIZES_SQL).to_pylist()
    }
    rows = vocabulary.approx_vocabulary_size(spark, any_tables).collect()
    assert len(rows) == len(exact_by_book)
    for row in rows:
        assert row.words == exact_by_book[row.book_id]["words"]
        for name in ("distinct_words", "distinct_tokens"):
            assert row[name] == pytest.approx(
                exact_by_book[row.book_id][name], rel=0.05, abs=2
            )


def test_frequent_words(spark, any_tables):
    lines = filter(
        plain.is_sentence,
        (row["line"] for row in LocalTables(any_tables).rows("book_lines")),
    )
    counts = Counter(word for line in lines for word in plain.split_words(line))
    assert_frequent_words(
        vocabulary.approx_frequent_words(spark, any_tables).collect(), counts
    )


def test_frequent_words_when_cardinality_far_exceeds_sketch_capacity(spark):
    rare_df = spark.range(400_000).select(concat(lit("rare"), "id").alias("line"))
    counts = Counter({f"word{n}": n for n in range(150, 700, 10)})
    common_df = spark.createDataFrame(
        [(" ".join([w] * n),) for w, n in counts.items()], "line string"
    )
    counts.update(f"rare{n}" for n in range(400_000))
    assert_frequent_words(
        find_frequent_words(rare_df.union(common_df).repartition(5)).collect(), counts
    )


def test_step_time_quantiles(spark, any_tables):
    durations = defaultdict(dict)
    for row in LocalTables(any_tables).rows("training_stats"):
        if row["duration_ms"] is not None:
            durations[row["run_id"]][row["worker_no"], row["iteration"]] = row[
                "duration_ms"
            ]
    rows = telemetry.approx_step_time_quantiles(spark, any_tables).collect()
    assert len(rows) == len(durations)
    for run_id, count, *estimates in rows:
        sorted_durations = sorted(durations[run_id].values())
        assert count == len(sorted_durations) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(sorted_durations, estimate) + 1,
                bisect_right(sorted_durations, estimate) + 1,
            )
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= count / 200 + 1
            )


def test_approx_nearest_to_vector(spark, any_tables):
    local_tables = LocalTables(any_tables)
    queries = {
        row["request_id"]: row["query_vector"]
        for row in local_tables.rows("neighbor_requests")
    }
    exact_pairs = {
        (row["request_id"], row["token_id"])
        for row in run_sql(any_tables, NEAREST_TO_VECTOR_SQL).to_pylist()
        if any(queries[row["request_id"]])
    }
    rows = sorted(neighbors.approx_nearest_to_vector(spark, any_tables).collect())
    approx_pairs = {(row.request_id, row.token_id) for row in rows}
    assert Counter(request_id for request_id, _ in approx_pairs) == Counter(
        request_id for request_id, _ in exact_pairs
    )
    assert len(approx_pairs) == len(rows) and len(
        approx_pairs & exact_pairs
    ) >= 0.9 * len(exact_pairs)
    for request_id in {row.request_id for row in rows}:
        _, ranks, tokens, scores = zip(
            *(row for row in rows if row.request_id == request_id)
        )
        cosines = plain.rank_by_cosine(
            local_tables.vectors, np.array(queries[request_id])
        )[1]
        assert ranks == tuple(range(1, len(ranks) + 1))
        assert (
            list(scores)
            == sorted(scores, reverse=True)
            == pytest.approx(cosines[list(tokens)])
        )


def test_approx_token_neighbors(spark, sample_tables):
    unit_vectors = load_unit_vectors(sample_tables)
    result_df = neighbors.approx_token_neighbors(spark, sample_tables).orderBy(
        "token_id", "rank"
    )
    tokens, ranks, neighbor_ids, scores = (
        c.to_numpy().reshape(-1, 5) for c in result_df.toArrow().columns
    )
    assert (tokens == np.flatnonzero(unit_vectors.any(axis=1))[:, None]).all()
    assert (ranks == np.arange(1, 6)).all() and (np.diff(scores) <= 0).all()
    assert (neighbor_ids != tokens).all() and np.diff(np.sort(neighbor_ids)).all()
    np.testing.assert_allclose(
        scores,
        (unit_vectors[tokens] * unit_vectors[neighbor_ids]).sum(axis=2),
        atol=1e-12,
    )

    sample_indices = np.random.default_rng(0).choice(len(tokens), 2000, replace=False)
    fifth_best_scores = [
        np.partition(unit_vectors @ unit_vectors[token], -6)[-6]
        for token in tokens[sample_indices, 0]
    ]
    assert (
        scores[sample_indices] >= np.array(fifth_best_scores)[:, None] - 1e-6
    ).mean() >= 0.92


def test_cluster_token_vectors(spark, sample_tables):
    unit_vectors = load_unit_vectors(sample_tables)
    assignments = (
        neighbors.cluster_token_vectors(spark, sample_tables)
        .toArrow()
        .sort_by("token_id")
    )
    assert assignments["token_id"].to_pylist() == list(range(len(unit_vectors)))
    for name in ("cluster_no", "score"):
        assert (
            assignments[name].is_valid().to_numpy() == unit_vectors.any(axis=1)
        ).all()

    tokens, clusters, scores = (
        column.to_numpy() for column in assignments.drop_null().columns
    )
    assert set(clusters) == set(range(64))
    centroids = np.array(
        [
            unit_vectors[tokens[clusters == cluster_no]].mean(axis=0)
            for cluster_no in range(64)
        ]
    )
    cosines = unit_vectors[tokens] @ (centroids.T / np.linalg.norm(centroids, axis=1))
    np.testing.assert_allclose(
        scores, cosines[np.arange(len(tokens)), clusters], atol=1e-9
    )
    assert (cosines.argmax(axis=1) == clusters).mean() >= 0.95
    labeled_vectors = np.column_stack([unit_vectors[tokens], clusters])
    assert len(np.unique(labeled_vectors, axis=0)) == len(
        np.unique(unit_vectors[tokens], axis=0)
    )


def test_no_empty_clusters_when_most_vectors_are_identical(spark):
    vectors = [[1.0, 0.0, 0.0]] * 500 + np.random.default_rng(0).normal(
        size=(30, 3)
    ).tolist()
    embeddings_df = spark.createDataFrame(
        enumerate(vectors), "token_id long, embedding array<float>"
    )
    assignments_df = fit_spherical_kmeans(
        TokenVectors(embeddings_df), clusters=12
    ).assign(embeddings_df)
    assert {row.cluster_no for row in assignments_df.collect()} == set(range(12))


def test_approximate_search_returns_all_tokens_when_k_exceeds_vocabulary_size(spark):
    vectors = np.random.default_rng(0).normal(size=(900, 3)).tolist() + [[0.0] * 3] * 2
    embeddings_df = spark.createDataFrame(
        enumerate(vectors), "token_id long, embedding array<float>"
    )
    query_df = spark.createDataFrame(
        [(1, [1.0, 2.0, 3.0], 2**31 - 1)], "id int, vector array<double>, k int"
    )
    rows = (
        ApproximateSearch(TokenVectors(embeddings_df))
        .nearest(query_df)
        .orderBy("rank")
        .collect()
    )
    assert len({row.neighbor_id for row in rows}) == len(rows) == 901
    assert [(row.neighbor_id, row.score) for row in rows[-2:]] == [
        (900, None),
        (901, None),
    ]


@pytest.mark.parametrize(
    "job",
    [
        vocabulary.approx_vocabulary_size,
        vocabulary.approx_frequent_words,
        telemetry.approx_step_time_quantiles,
        neighbors.approx_nearest_to_vector,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_tables, job):
    assert job(spark, empty_tables).collect() == []


def test_approximate_search_is_unchanged_when_matrix_exceeds_broadcast_limit(
    spark, limit_broadcasts
):
    vectors = (
        np.random.default_rng(0).normal(size=(2000, 4)).tolist() + [[1.0] * 4] * 1000
    )
    embeddings_df = spark.createDataFrame(
        enumerate(vectors), "token_id long, embedding array<float>"
    )
    queries_df = embeddings_df.selectExpr("token_id", "embedding AS vector", "3 AS k")
    expected = (
        ApproximateSearch(TokenVectors(embeddings_df)).nearest(queries_df).toArrow()
    )
    limit_broadcasts(10_000)
    assert_same_rows(
        ApproximateSearch(TokenVectors(embeddings_df)).nearest(queries_df), expected
    )
