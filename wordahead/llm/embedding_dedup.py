"""Near-duplicate embedding detection using one HNSW graph per shard.

The distinct vectors of each label are hash-partitioned into shards of bounded size, and each
shard's graph is built once. Every shard is then queried with its own vectors and those of each
lower-numbered shard, so each pair of vectors is evaluated in exactly one task. That task counts its
links and emits a spanning forest, so the pairs themselves are never shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    forall,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    xxhash64,
)

from wordahead.functions.batches import (
    to_list_array,
    extend_schema,
    from_matrix,
    list_lengths,
    batch_slices,
    to_matrix,
    normalize_rows,
)
from wordahead.llm.buckets import replicate_to_tiles
from wordahead.llm.components import UnionFind, with_component_ids
from wordahead.llm.frames import staged
from wordahead.llm.hnsw import BATCH_SIZE, SmallWorld
from wordahead.llm.ragged import lengths_to_offsets
from wordahead.operators.skew import prepare_for_skew_join
from wordahead.runtime import distribute_package, get_parallelism

MAX_SHARD_ELEMENTS = 1 << 22
# The graph uses single precision, so lower the search threshold by this much to allow for rounding.
SEARCH_MARGIN = 1e-4
_SEARCH_RESULT_SCHEMA = "node long, root long, n_links long, beam long, recall double"


@dataclass(frozen=True)
class EmbeddingDedup:
    """Links same-label vectors whose double-precision cosine similarity is at least ``threshold``.

    Before a shard is queried, its beam width is doubled until recall, audited against brute-force
    search, reaches ``target_recall``. The audit queries every vector whose id is divisible by
    ``audit_every``. Since few of those may have a near duplicate, it also queries synthetic probes
    placed just within the threshold of the shard's own vectors.
    """

    threshold: float = 0.93
    shard_size: int = 16384
    degree: int = 16
    first_beam: int = 16
    target_recall: float = 0.99
    audit_every: int = 50

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.degree < 2 or self.target_recall > 1:
            raise ValueError(
                "threshold and recall must be from 0 to 1, and the degree at least 2"
            )

    def apply(
        self,
        embeddings: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        label_column: str | None = "label",
    ) -> DataFrame:
        """Return ``(vec_id, n_links, component_id, kept, beam, recall)`` for every row.

        Each connected component is identified by its smallest id, and that row is kept. ``beam``
        and ``recall`` are the maximum beam width and minimum audited recall across the searches
        involving the vector. A row has no links if its label is null, or if its vector is null,
        zero or has a null or non-finite element. Vectors of different lengths are never linked.
        Duplicate rows are linked like any other identical vectors. A row with a null id can be
        linked but is never kept.
        """
        input_df = embeddings.select(
            col(id_column).alias("vec_id"),
            col(vector_column).alias("vector"),
            (lit(0) if label_column is None else col(label_column)).alias("label"),
        )
        is_valid = col("label").isNotNull() & _is_finite_nonzero(col("vector"))
        index_df = self._index(input_df.filter(is_valid))
        links_df = staged(self._query_every_shard(index_df), "vector-links")
        node_stats_df = links_df.groupBy("node").agg(
            F.sum("n_links").alias("n_links"),
            F.max("beam").alias("beam"),
            F.min("recall").alias("recall"),
        )
        members_df = (
            input_df.filter(is_valid)
            .join(index_df, ["label", "vector"])
            .select("vec_id", "node")
        )
        components_df = with_component_ids(
            members_df.join(prepare_for_skew_join(node_stats_df), "node"),
            links_df,
            "vec_id",
        )
        invalid_df = input_df.filter(~is_valid).selectExpr(
            "vec_id", "0L AS n_links", "vec_id AS component_id"
        )
        is_kept = coalesce(col("vec_id") == col("component_id"), lit(False)).alias(
            "kept"
        )
        result_df = components_df.unionByName(invalid_df, allowMissingColumns=True)
        return result_df.select(
            "vec_id", "n_links", "component_id", is_kept, "beam", "recall"
        )

    def _index(self, df: DataFrame) -> DataFrame:
        """Build the index: one row per distinct vector, with its shard and per-layer neighbours."""
        distinct_df = df.groupBy("label", "vector").agg(
            count("*").alias("copies"),
            (count_if(col("vec_id") % self.audit_every == 0) > 0).alias("audited"),
        )
        space_key = struct("label", size("vector").alias("width"))
        nodes_df = distinct_df.withColumns(
            {"node": monotonically_increasing_id(), "space": space_key}
        )
        distinct_df = staged(nodes_df, "distinct-vectors")
        shard_capacity = least(
            lit(self.shard_size), MAX_SHARD_ELEMENTS / col("space.width")
        )
        shard_counts_df = distinct_df.groupBy("space").agg(
            ceil(count("*") / shard_capacity).alias("shards")
        )
        sharded_df = distinct_df.join(
            prepare_for_skew_join(shard_counts_df), "space"
        ).withColumns(
            {"order": xxhash64("vector"), "shard": pmod(xxhash64("vector"), "shards")}
        )

        def build_shard_graph(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("order")
            graph = SmallWorld.build(
                _to_unit_vectors(shard).astype(np.float32), self.degree
            )
            with_positions = shard.append_column(
                "place", pa.array(np.arange(len(shard)))
            )
            return with_positions.append_column(
                "layers", _serialize_layers(graph.layers)
            )

        distribute_package(df.sparkSession)
        partitioned_df = sharded_df.repartition(
            get_parallelism(df.sparkSession), "space", "shard"
        )
        schema = extend_schema(
            partitioned_df,
            partitioned_df.columns,
            "place long, layers array<array<int>>",
        )
        return staged(
            partitioned_df.groupBy("space", "shard").applyInArrow(
                build_shard_graph, schema
            ),
            "small-worlds",
        )

    def _query_every_shard(self, index_df: DataFrame) -> DataFrame:
        tile_keys = ("space", "low", "high")
        tiles_df = replicate_to_tiles(index_df, col("shard"), col("shards"))
        partitioned_df = tiles_df.repartition(
            get_parallelism(index_df.sparkSession), *tile_keys
        )
        return partitioned_df.groupBy(*tile_keys).applyInArrow(
            lambda tile: self._query(tile), _SEARCH_RESULT_SCHEMA
        )

    def _query(self, tile: pa.Table) -> pa.Table:
        """Query the graph of the tile's high shard with the vectors of its low shard."""
        tile = tile.sort_by([("is_high", "ascending"), ("place", "ascending")])
        is_same_shard = tile["low"][0] == tile["high"][0]
        n_queries = len(tile) - tile["is_high"].combine_chunks().true_count
        graph_start = 0 if is_same_shard else n_queries
        vectors = _to_unit_vectors(tile)
        nodes = tile["node"].to_numpy()
        copy_counts = tile["copies"].to_numpy()
        forest = UnionFind(nodes)
        n_links = (copy_counts - 1) * is_same_shard
        beam = self.first_beam
        recall = 1.0
        if n_queries and graph_start < len(tile):
            queries = vectors[:n_queries].astype(np.float32)
            graph_vectors = vectors[graph_start:].astype(np.float32)
            graph = SmallWorld(
                graph_vectors,
                _deserialize_layers(tile["layers"][graph_start:].combine_chunks()),
            )
            beam, recall = self._audit(
                graph, queries[tile["audited"].to_numpy()[:n_queries]]
            )
            for batch in batch_slices(
                n_queries, len(graph_vectors), at_least=BATCH_SIZE
            ):
                hits = graph.within(
                    queries[batch], self.threshold - SEARCH_MARGIN, beam
                )
                candidates = np.flatnonzero(hits.any(axis=0))
                verified = (
                    vectors[:n_queries][batch] @ vectors[graph_start + candidates].T
                    >= self.threshold
                )
                left, right = np.nonzero(hits[:, candidates] & verified)
                left = left + batch.start
                right = candidates[right] + graph_start
                left, right = left[left < right], right[left < right]
                np.add.at(n_links, left, copy_counts[right])
                np.add.at(n_links, right, copy_counts[left])
                forest.unite(left, right)
        metrics = {
            "beam": np.full(len(tile), beam),
            "recall": np.full(len(tile), recall),
        }
        return pa.table(
            {"node": nodes, "root": forest.roots(), "n_links": n_links, **metrics}
        )

    def _audit(self, graph: SmallWorld, queries: np.ndarray) -> tuple[int, float]:
        """Double the beam from ``first_beam`` until recall meets the target, and return both."""

        def measure_recall(query_vectors: np.ndarray, beam: int) -> float:
            n_found = n_expected = 0
            for batch in batch_slices(
                len(query_vectors), len(graph.vectors), at_least=BATCH_SIZE
            ):
                ground_truth = query_vectors[batch] @ graph.vectors.T >= self.threshold
                hits = graph.within(
                    query_vectors[batch], self.threshold - SEARCH_MARGIN, beam
                )
                n_found = n_found + (ground_truth & hits).sum()
                n_expected = n_expected + ground_truth.sum()
            return n_found / n_expected if n_expected else 1.0

        probes = _rotate_randomly(
            graph.vectors[-BATCH_SIZE:], min(self.threshold + SEARCH_MARGIN, 1)
        )
        beam = self.first_beam
        while (
            recall := min(measure_recall(queries, beam), measure_recall(probes, beam))
        ) < self.target_recall:
            beam *= 2
        return beam, recall


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return coalesce(is_finite & exists(vector, lambda x: x != 0), lit(False))


def _to_unit_vectors(table: pa.Table) -> np.ndarray:
    return normalize_rows(to_matrix(table["vector"].combine_chunks()))


def _rotate_randomly(vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Rotate each unit vector in a random direction to the given cosine with the original."""
    noise = np.random.default_rng(0).standard_normal(vectors.shape)
    orthogonal = normalize_rows(noise - vectors * np.vecdot(noise, vectors)[:, None])
    return (cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal).astype(np.float32)


def _serialize_layers(layers: list[np.ndarray]) -> pa.ListArray:
    """Return each node's neighbour lists, one per layer containing it, bottom layer first."""
    nodes = np.concatenate([np.arange(len(layer)) for layer in reversed(layers)])
    neighbours = np.vstack(layers[::-1])[np.argsort(nodes, kind="stable")]
    return to_list_array(from_matrix(neighbours), np.bincount(nodes))


def _deserialize_layers(layers_by_node: pa.ListArray) -> list[np.ndarray]:
    layer_counts = list_lengths(layers_by_node)
    neighbours = to_matrix(layers_by_node.flatten())
    offsets = lengths_to_offsets(layer_counts)[:-1]
    return [
        neighbours[offsets[layer_counts > level] + level]
        for level in reversed(range(layer_counts[0]))
    ]
