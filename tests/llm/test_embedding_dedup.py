"""Tests for HNSW embedding deduplication against exact all-pairs cosine similarity."""

import math

import numpy as np
import pytest

from tests.llm.corpora import label_connected_components, with_conflicting_columns
from tests.support import assert_same_rows
from wordahead.functions.batches import normalize_rows
from wordahead.llm.embedding_dedup import EmbeddingDedup
from wordahead.llm.hnsw import SmallWorld
from wordahead.runtime import create_local_df

SCHEMA = "vec_id long, embedding array<float>, label int"


def make_clustered_vectors(cluster_sizes: list[int], dim: int = 32) -> np.ndarray:
    """Generate clusters with cosine similarities both above and below the default threshold."""
    rng = np.random.default_rng(1)
    centres = np.repeat(
        rng.standard_normal((len(cluster_sizes), dim)), cluster_sizes, axis=0
    )
    noise = rng.uniform(0, 0.35, (len(centres), 1)) * rng.standard_normal(centres.shape)
    return rng.permutation(centres + noise).astype(np.float32)


@pytest.mark.parametrize("shard_size", [300, 16384])
def test_meets_target_recall_without_false_positives(spark, shard_size):
    vectors = make_clustered_vectors([400, *[5] * 60, *[2] * 200, *[1] * 700])
    vectors[1:4] = vectors[0]
    labels = (np.arange(len(vectors)) % 7 == 6).astype(int)
    df = create_local_df(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()), SCHEMA
    )
    result = EmbeddingDedup(shard_size=shard_size).apply(df).toArrow().sort_by("vec_id")

    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    expected_counts = adjacency.sum(axis=1) - 1
    actual_counts = result["n_links"].to_numpy()
    assert (actual_counts <= expected_counts).all()
    assert (
        actual_counts[expected_counts > 0] / expected_counts[expected_counts > 0]
    ).mean() > 0.98
    roots = np.array(
        label_connected_components(
            len(vectors), zip(*np.nonzero(np.triu(adjacency, 1)))
        )
    )
    components = result["component_id"].to_numpy()
    assert (roots[components] == roots).all() and (components == roots).mean() > 0.99
    assert result["recall"].to_numpy().min() >= 0.99


def test_widens_beam_for_low_degree_graph(spark):
    vectors = make_clustered_vectors([2] * 400)
    df = create_local_df(
        spark, [(i, vector, 0) for i, vector in enumerate(vectors.tolist())], SCHEMA
    )
    metrics = (
        EmbeddingDedup(degree=2, first_beam=1)
        .apply(df)
        .select("beam", "recall")
        .first()
    )
    assert metrics.beam >= 8 and metrics.recall >= 0.99


def test_multilayer_search_has_high_recall_with_narrow_beam():
    vectors = normalize_rows(make_clustered_vectors([1500, *[1] * 2500])).astype(
        np.float32
    )
    graph = SmallWorld.build(vectors)
    assert [len(layer) for layer in graph.layers] == [1, 15, 250, 4000]
    expected = vectors[-500:] @ vectors.T >= 0.93
    actual = graph.within(vectors[-500:], 0.93, beam=32)
    assert ((actual & expected).sum(axis=1) / expected.sum(axis=1)).mean() > 0.97


@pytest.mark.parametrize("shard_size", [1, 100])
def test_edge_case_vectors(spark, shard_size):
    def make_unit_vector(cosine):
        return [cosine, math.sqrt(1 - cosine**2)]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors)] + [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [1e-40, -0.0], 1),
        (None, [3e38, 0.0], 1),
        (3, [1.0, 0.0, 0.0], 1),
        (4, [1.0, 0.0], None),
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], 2),
        (7, make_unit_vector(0.930001), 2),
        (8, [1.0, 0.0], 3),
        (9, make_unit_vector(0.929999), 3),
        (10, [2.0], 1),
        (11, [-2.0], 1),
    ]
    result_df = EmbeddingDedup(shard_size=shard_size).apply(
        with_conflicting_columns(create_local_df(spark, rows, SCHEMA))
    )
    singletons = [(i, 0, i, True) for i in (3, 4, 5, 8, 9, 10, 11, *range(100, 112))]
    duplicates = [
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (None, 3, 1, False),
    ]
    expected = [*singletons, *duplicates, (6, 1, 6, True), (7, 1, 6, False)]
    assert_same_rows(result_df.drop("beam", "recall"), expected)
