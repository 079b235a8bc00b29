"""Connected components: task-local union-find to reduce edges, then a distributed algorithm for the final result."""

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tierlake.llm.lookups import salted_join
from tierlake.runtime.frames import materialise


class UnionFind:
    """Disjoint sets over `range(size)`. Reduces any edge list to a spanning forest of fewer than `size` edges."""

    def __init__(self, size: int):
        self.leaders = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (is_disjoint := self.leaders[left] != self.leaders[right]).any():
            left = self.leaders[left[is_disjoint]]
            right = self.leaders[right[is_disjoint]]
            np.minimum.at(
                self.leaders, np.maximum(left, right), np.minimum(left, right)
            )
            while not np.array_equal(
                grandparents := self.leaders[self.leaders], self.leaders
            ):
                self.leaders = grandparents

    def spanning_links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all non-root members and their roots. A set's root is its smallest member."""
        members = np.flatnonzero(self.leaders != np.arange(len(self.leaders)))
        return members, self.leaders[members]


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Root nodes have no output row. The algorithm alternates large-star and small-star steps (Kiveris et al.,
    2014), which never increase the edge count and converge in a number of iterations logarithmic in component
    size. Adjacency lists are never collected: minima use map-side aggregation, and lookup joins are salted.
    Each iteration is materialised to shared storage.
    """
    node = F.col("node")
    root = F.col("root")
    lowest = F.col("lowest")
    endpoints = input_edges.columns
    edges = materialise(
        input_edges.select(
            F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
        ).filter(node != root)
    )

    def with_min_neighbour(endpoint: str, graph: DataFrame) -> DataFrame:
        return salted_join(
            graph,
            graph.groupBy(node.alias(endpoint)).agg(F.min("root").alias("lowest")),
            endpoint,
        )

    changed = not edges.isEmpty()
    while changed:
        large_star = with_min_neighbour("root", edges).select(
            node,
            F.coalesce(lowest, root).alias("root"),
            lowest.isNotNull().alias("moved"),
        )
        small_star = with_min_neighbour("node", large_star).select(
            F.when(root == lowest, node).otherwise(root).alias("node"),
            lowest.alias("root"),
            (F.col("moved") | (root != lowest)).alias("moved"),
        )
        observation = Observation()
        distinct_edges = small_star.groupBy("node", "root").agg(
            F.bool_or("moved").alias("moved")
        )
        edges = materialise(
            distinct_edges.observe(observation, F.bool_or("moved").alias("moved")).drop(
                "moved"
            )
        )
        changed = observation.get["moved"]
    return edges


def with_component_minimum(
    nodes: DataFrame, edges: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Add each component's minimum `value_col` to the materialised `nodes`. Isolated nodes get null."""
    roots = connected_components(edges)
    members = roots.union(roots.select("root", "root").distinct()).toDF(key, "root")
    minima = (
        members.join(nodes.select(key, value_col), key)
        .groupBy("root")
        .agg(F.min(value_col).alias(output_col))
    )
    return nodes.join(salted_join(members, minima, "root").drop("root"), key, "left")
