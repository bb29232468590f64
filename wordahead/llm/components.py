"""Connected components, using union-find within tasks and star contraction across the cluster."""

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least

from wordahead.llm.frames import staged
from wordahead.operators.skew import prepare_for_skew_join


class UnionFind:
    """Union-find over a task's rows, so the task emits one edge per node instead of every pair."""

    def __init__(self, nodes: np.ndarray):
        self._nodes, self._slots = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def unite(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        left = self._slots[left_rows]
        right = self._slots[right_rows]
        while (is_disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[is_disjoint]]
            right = self._roots[right[is_disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                compressed := self._roots[self._roots], self._roots
            ):
                self._roots = compressed

    def roots(self) -> np.ndarray:
        """Return the smallest node in each row's component."""
        return self._nodes[self._roots[self._slots]]


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each node in the ``(node, root)`` edges to the smallest node in its component.

    Roots are omitted from the output. Alternating large-star and small-star steps (Kiveris et al.,
    2014) converges in few iterations, even on long chains, and never increases the edge count.
    """

    def with_min_neighbor(edges: DataFrame, join_key: str) -> DataFrame:
        min_neighbors = edges.groupBy(col("node").alias(join_key)).agg(
            F.min("root").alias("smallest")
        )
        return edges.join(prepare_for_skew_join(min_neighbors), join_key, "left")

    edges = edges.filter("node != root").select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    )
    while True:
        large_star = with_min_neighbor(edges, "root").selectExpr(
            "node", "coalesce(smallest, root) AS root", "smallest IS NOT NULL AS moved"
        )
        small_star = with_min_neighbor(large_star, "node").selectExpr(
            "if(root = smallest, node, root) AS node",
            "smallest AS root",
            "moved OR root != smallest AS moved",
        )
        observation = Observation()
        small_star = small_star.groupBy("node", "root").agg(
            F.max("moved").alias("moved")
        )
        small_star = small_star.observe(observation, count_if("moved").alias("moved"))
        edges = staged(small_star.drop("moved"), "links")
        # Spark reports no observed metrics at all if it determines that the plan is empty.
        if not any(observation.get.values()):
            return edges


def with_component_ids(df: DataFrame, edges: DataFrame, id_column: str) -> DataFrame:
    """Add ``component_id``, the smallest id among rows whose ``node`` is in the same component."""
    with_roots = df.join(find_component_roots(edges), "node", "left")
    with_roots = with_roots.withColumn("root", coalesce("root", "node"))
    component_ids = with_roots.groupBy("root").agg(
        F.min(id_column).alias("component_id")
    )
    return with_roots.join(prepare_for_skew_join(component_ids), "root").drop("root")
