"""Spherical k-means clustering and cluster-based approximate nearest neighbor search."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from wordahead.functions.batches import (
    to_list_array,
    derive_columns,
    batch_slices,
    to_matrix,
    normalize_rows,
)
from wordahead.functions.cosine import FULL_PRECISION_SCALE
from wordahead.functions.vectors import is_zero
from wordahead.operators.embeddings import TokenVectors
from wordahead.operators.neighbors import CosineSearch
from wordahead.operators.reduction import Arrays, sum_over_tasks
from wordahead.runtime import (
    broadcast,
    checkpoint,
    require_broadcastable,
    get_parallelism,
)

NUM_CLUSTERS = 64
SAME_DIRECTION_THRESHOLD = 1 - 1e-12


@dataclass(frozen=True)
class Clustering:
    """Vectors are assigned to the nearest of ``anchors``; ``centres`` are the resulting centroids."""

    anchors: np.ndarray
    centres: np.ndarray

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``cluster_no`` and ``score``, the cosine similarity to the cluster's centroid.

        Both columns are null for zero vectors.
        """
        clustering_bc = broadcast(df.sparkSession, self)

        def assign_batch(batch: pa.RecordBatch) -> list[pa.Array]:
            unit_vectors = normalize_rows(to_matrix(batch["embedding"]))
            zero_mask = ~unit_vectors.any(axis=1)
            cluster_ids = _assign_clusters(unit_vectors, clustering_bc.value.anchors)
            scores = np.einsum(
                "nd,nd->n", unit_vectors, clustering_bc.value.centres[cluster_ids]
            ).clip(-1, 1)
            return [
                pa.array(cluster_ids, pa.int32(), mask=zero_mask),
                pa.array(scores, mask=zero_mask),
            ]

        return derive_columns(df, assign_batch, "cluster_no int, score double")


def fit_spherical_kmeans(
    vectors: TokenVectors,
    clusters: int = NUM_CLUSTERS,
    tolerance: float = 0.04,
    max_iterations: int = 100,
    seed: int = 42,
) -> Clustering:
    """Fit spherical k-means, running one Spark job per iteration.

    Unlike MLlib's k-means, this reseeds empty clusters and measures convergence by reassignments:
    it stops when the fraction of vectors closer to another cluster's centroid is at most
    ``tolerance``. Raises ``RuntimeError`` if it does not converge within ``max_iterations``.
    """
    spark = vectors.table.sparkSession
    require_broadcastable(spark, 16 * clusters * vectors.width, "the cluster centres")
    vectors_df = (
        _filter_nonzero_vectors(vectors)
        .repartition(get_parallelism(spark), "token_id")
        .persist()
    )
    try:
        anchors, prev_anchors = _sample_unit_vectors(vectors, clusters, seed), None
        for _ in range(max_iterations):
            stats = _aggregate_cluster_stats(vectors_df, anchors, prev_anchors)
            if (
                prev_anchors is not None
                and stats["moved"][0] <= tolerance * stats["sizes"].sum()
            ):
                return Clustering(prev_anchors, anchors)
            centroids = normalize_rows(stats["sums"].reshape(anchors.shape))
            empty_clusters = np.flatnonzero(stats["sizes"] == 0)
            outliers = _find_farthest_vectors(
                vectors_df, Clustering(anchors, centroids), len(empty_clusters)
            )
            centroids[empty_clusters[: len(outliers)]] = outliers
            anchors, prev_anchors = centroids, None if len(outliers) else anchors
        raise RuntimeError(
            f"the clusters have not settled after {max_iterations} passes"
        )
    finally:
        vectors_df.unpersist()


class ApproximateSearch:
    """Inverted file (IVF) search that scores each query only against its nearest cells.

    The n token vectors are partitioned into ``num_cells`` cells (sqrt(n) by default) around
    randomly sampled tokens.
    """

    def __init__(
        self, vectors: TokenVectors, num_cells: int | None = None, seed: int = 42
    ):
        spark = vectors.table.sparkSession
        num_cells = num_cells or math.isqrt(vectors.size)
        require_broadcastable(
            spark, 16 * num_cells * vectors.width, "the cells' anchors"
        )
        anchors = _sample_unit_vectors(vectors, num_cells, seed)
        # Zero vectors go in a dedicated cell, which is always last in the probe order.
        cell = coalesce("cluster_no", lit(len(anchors)))
        repartitioned_df = vectors.table.repartition(get_parallelism(spark), "token_id")
        assigned_df = (
            Clustering(anchors, anchors)
            .assign(repartitioned_df)
            .withColumn("cell", cell)
        )
        self._exact = CosineSearch(checkpoint(assigned_df), FULL_PRECISION_SCALE)
        cell_sizes = np.array(
            [self._exact.cell_sizes.get(cell, 0) for cell in range(len(anchors) + 1)]
        )
        self._cells = broadcast(spark, (anchors, cell_sizes))

    def nearest(
        self,
        queries: DataFrame,
        skip_best: bool = True,
        min_probes: int = 12,
        candidates_per_neighbor: int = 200,
    ) -> DataFrame:
        """Approximate ``CosineSearch.nearest``: same row count and exact scores, but recall may drop.

        Each query probes its ``min_probes`` nearest cells, then further cells until it has scanned
        ``candidates_per_neighbor`` tokens for each requested neighbor.
        """
        cells_bc = self._cells

        def select_probe_cells(batch: pa.RecordBatch) -> list[pa.Array]:
            anchors, cell_sizes = cells_bc.value
            unit_vectors = normalize_rows(to_matrix(batch["vector"]))
            min_candidates = (
                batch["k"].to_numpy().astype(np.int64) + 1
            ) * candidates_per_neighbor
            cells, counts = [], []
            for rows in batch_slices(len(unit_vectors), len(anchors)):
                order = np.argsort(unit_vectors[rows] @ -anchors.T, axis=1)
                order = np.pad(order, [(0, 0), (0, 1)], constant_values=len(anchors))
                probe_mask = (
                    np.cumsum(cell_sizes[order], axis=1) - cell_sizes[order]
                    < min_candidates[rows, None]
                )
                probe_mask[:, :min_probes] = True
                cells.append(order[probe_mask])
                counts.append(probe_mask.sum(axis=1))
            return [
                to_list_array(
                    np.concatenate(cells, dtype=np.int32), np.concatenate(counts)
                )
            ]

        routed_df = derive_columns(queries, select_probe_cells, "cells array<int>")
        return self._exact.nearest(routed_df, skip_best)


def _filter_nonzero_vectors(vectors: TokenVectors) -> DataFrame:
    return vectors.table.filter(~is_zero(col("embedding")))


def _sample_unit_vectors(vectors: TokenVectors, count: int, seed: int) -> np.ndarray:
    sample_df = (
        _filter_nonzero_vectors(vectors)
        .orderBy(xxhash64("token_id", lit(seed)))
        .limit(count)
    )
    embeddings = [row.embedding for row in sample_df.collect()]
    return normalize_rows(np.array(embeddings or [[0.0] * vectors.width]))


def _find_farthest_vectors(
    vectors_df: DataFrame, clustering: Clustering, count: int
) -> np.ndarray:
    """Return up to ``count`` distinct vectors farthest from their centroids, normalized."""
    farthest = []
    if count:
        candidates_df = clustering.assign(vectors_df).filter(
            col("score") < SAME_DIRECTION_THRESHOLD
        )
        distinct_df = candidates_df.groupBy("embedding").agg(
            F.min("score").alias("score")
        )
        farthest = [
            row.embedding
            for row in distinct_df.orderBy("score", "embedding").take(count)
        ]
    return normalize_rows(np.array(farthest).reshape(-1, clustering.anchors.shape[1]))


def _aggregate_cluster_stats(
    vectors_df: DataFrame, anchors: np.ndarray, prev_anchors: np.ndarray | None
) -> Arrays:
    """Compute each cluster's size and vector sum, and count reassignments since ``prev_anchors``."""
    spark = vectors_df.sparkSession
    anchors_bc = broadcast(spark, (anchors, prev_anchors))

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Arrays:
        current, previous = anchors_bc.value
        sums = np.zeros_like(current)
        sizes = np.zeros(len(current))
        num_reassigned = np.zeros(1)
        for batch in batches:
            unit_vectors = normalize_rows(to_matrix(batch["embedding"]))
            cluster_ids = _assign_clusters(unit_vectors, current)
            np.add.at(sums, cluster_ids, unit_vectors)
            sizes += np.bincount(cluster_ids, minlength=len(current))
            if previous is not None:
                num_reassigned += np.count_nonzero(
                    cluster_ids != _assign_clusters(unit_vectors, previous)
                )
        return {"sums": sums.ravel(), "sizes": sizes, "moved": num_reassigned}

    stats = sum_over_tasks(
        vectors_df, aggregate_partition, 2 * anchors.nbytes * get_parallelism(spark)
    )
    anchors_bc.destroy()
    return stats


def _assign_clusters(unit_vectors: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    slices = batch_slices(len(unit_vectors), len(anchors))
    return np.concatenate(
        [(unit_vectors[rows] @ anchors.T).argmax(axis=1) for rows in slices]
    )
