"""Distributed connected components for graphs that are too large for one machine."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from clicktide.operators.skew import Salting
from clicktide.storage import IterationCheckpointer


def compress_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an in-memory edge list to one edge per non-root node, pointing to the minimum node of its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = parents != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parents[is_non_root]]


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return one edge per non-root node, pointing to the minimum node of its connected component.

    Input edges must point from a ``node`` to a smaller ``root``. The algorithm alternates the large-star and
    small-star steps of Kiveris et al. (2014), which roughly halve path lengths per iteration and never increase the
    edge count. Each iteration is checkpointed to a shared table that replaces the previous checkpoint.
    """
    checkpointer = IterationCheckpointer()
    edges = checkpointer.advance(edges.distinct())
    while not _is_star_forest(edges):
        min_roots = edges.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("above")
        )
        relinked = Salting.measure(["root"], left=edges).join(edges, min_roots, "left")
        relinked = relinked.select("node", coalesce("above", "root").alias("root"))

        # Small-star step: link each node, and all of its other roots, to its minimum root.
        relinked = relinked.withColumn(
            "least", F.min("root").over(Window.partitionBy("node"))
        )
        node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
        edges = checkpointer.advance(
            relinked.select(node.alias("node"), col("least").alias("root")).distinct()
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_below", "end"))
    node_stats = endpoints.groupBy("end").agg(
        F.max("is_below").alias("is_below"), count("*").alias("edges")
    )
    return node_stats.filter((col("is_below") == 1) & (col("edges") > 1)).isEmpty()
