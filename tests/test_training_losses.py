"""Test the losses reported by training runs and the cost of computing them."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests import brute_force as plain
from wordahead.models import scoring
from wordahead.models.feeds import Feed
from wordahead.models.lstm import Sequences, final_hidden
from wordahead.models.network import Network, init_vector_model

NUM_PREFIXES = 19 * 17


@pytest.fixture
def windows(spark) -> Feed:
    columns = "id", "array(id % 19, id % 17, id % 7) AS context", "id % 5 AS target"
    return Feed(spark.range(5000).selectExpr(*columns))


@pytest.fixture
def passes(monkeypatch) -> list[int]:
    """Record the number of distinct (partition, two-token prefix) pairs in each scoring pass."""
    prefix_counts = []
    derive_columns = scoring.derive_columns

    def derive_columns_spy(rows, *args, **kwargs):
        prefixes_df = rows.select(spark_partition_id(), F.slice("context", 1, 2))
        prefix_counts.append(prefixes_df.distinct().count())
        return derive_columns(rows, *args, **kwargs)

    monkeypatch.setattr(scoring, "derive_columns", derive_columns_spy)
    return prefix_counts


def assert_prefixes_are_shared(
    spark, prefix_counts: list[int], expected_passes: int
) -> None:
    """Assert the pass count, allowing one duplicate prefix per partition boundary."""
    assert len(prefix_counts) == expected_passes
    assert max(prefix_counts) < NUM_PREFIXES + spark.sparkContext.defaultParallelism


def to_reference_model(network: Network) -> plain.Model:
    return {
        name: network[name].astype(np.float64) for name in network.architecture.shapes
    }


def reference_loss(network: Network, feed: Feed) -> float:
    return plain.mean_loss(
        to_reference_model(network), feed.rows.select("context", "target").collect()
    )


def test_skewed_context_is_split_across_partitions(spark):
    df = spark.range(0, 32_000, 1, 32).selectExpr(
        "array(1, 2, 3) AS context", "4 AS target"
    )
    counts_df = (
        scoring.range_partition_by_context(Feed(df), 4)
        .rows.groupBy(spark_partition_id())
        .count()
    )
    assert max(row["count"] for row in counts_df.collect()) < 12_000


def test_forward_pass_does_not_materialize_gates_for_all_rows():
    network = init_vector_model(3, 64, init_std=0.1).astype("float64")
    vectors = np.random.default_rng(1).normal(size=(3000, 3, 3))
    tracemalloc.start()
    try:
        hidden = final_hidden(
            network, Sequences.consecutive(np.vstack(vectors), np.full(3000, 3))
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    expected = [
        plain.forward(to_reference_model(network), sequence)[1] for sequence in vectors
    ]
    np.testing.assert_allclose(hidden, expected, rtol=0, atol=1e-14)
    assert peak_bytes < 11 * hidden.nbytes
