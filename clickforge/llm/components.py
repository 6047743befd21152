"""Connected components, for distributed edge tables and for small in-memory graphs."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickforge.llm.keyed import SideTable
from clickforge.runtime import materialize_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``component``, the smallest reachable node id.

    ``edges`` has two id columns. In each iteration a node keeps one edge, to the parent of its
    smallest neighbour, and its other edges are reassigned to that neighbour. This halves path
    lengths without increasing the edge count, until every component is a star graph.
    """
    current_edges = materialize_to_parquet(
        _orient_edges(edges, *map(F.col, edges.columns)).distinct()
    )
    while True:
        min_parents = SideTable(
            current_edges.groupBy("node").agg(F.min("parent").alias("lowest"))
        )
        joined = min_parents.attach(current_edges.distinct(), "node")
        # A checkpoint would keep the joins' size estimate, whose digit count grows exponentially.
        joined = materialize_to_parquet(
            min_parents.attach(joined, "parent", node="parent", lowest="grandparent")
        )
        is_min_parent = F.col("parent") == F.col("lowest")
        if joined.filter(~is_min_parent | F.col("grandparent").isNotNull()).isEmpty():
            return joined.select("node", F.col("parent").alias("component"))
        src = F.when(is_min_parent, F.col("node")).otherwise(F.col("lowest"))
        current_edges = _orient_edges(joined, src, F.coalesce("grandparent", "parent"))


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    return edges.select(*endpoints).filter("node != parent")


def min_reachable_nodes(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node in its connected component."""
    labels = np.arange(num_nodes)
    while (labels_differ := labels[src] != labels[dst]).any():
        src = labels[src[labels_differ]]
        dst = labels[dst[labels_differ]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
