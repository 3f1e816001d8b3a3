"""Connected components for distributed graphs and for small in-memory graphs within a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ampyard.llm.support.skew import salted_join
from ampyard.sources.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``node``, ``other``) with its ``component``, the smallest reachable node.

    Large-star and small-star steps alternate until every component is a star (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014). This converges in a polylogarithmic number of steps, none of
    which increases the edge count. Self-loops are ignored.
    """
    node = F.col("node")
    other = F.col("other")
    min_node = F.col("lowest")
    large_star = False
    while True:
        edges = materialize(edges.filter(node != other).distinct())
        arcs = edges.unionByName(edges.select(other.alias("node"), node.alias("other")))
        node_stats = materialize(
            arcs.groupBy("node").agg(
                F.min(F.least(node, other)).alias("lowest"), F.count("*").alias("size")
            )
        )
        if node_stats.filter((min_node < node) & (F.col("size") > 1)).isEmpty():
            return node_stats.select("node", min_node.alias("component"))
        joined_df = salted_join(
            arcs.filter(other > node if large_star else other < node),
            node_stats,
            ["node"],
        )
        source_node = other if large_star else F.explode(F.array(node, other))
        edges = joined_df.select(source_node.alias("moved"), min_node).toDF(
            "node", "other"
        )
        large_star = not large_star


def local_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable over the given edges for each node from 0 to ``n_nodes`` - 1."""
    root = np.arange(n_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    return root
