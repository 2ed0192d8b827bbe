"""Connected components of a graph given as an edge list.

Each iteration makes every node's smallest neighbour its parent, shortcuts to the grandparent, and relinks all
other edges to their endpoints' parents (Liu and Tarjan, 2019). No iteration adds edges or collects a node's
neighbours in one task, and the number of iterations is logarithmic in the component size.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlework.scratch import ScratchTable


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Roots are omitted from the result. Edges are undirected and may contain duplicates.
    """
    node = F.greatest(*edges.columns)
    root = F.least(*edges.columns)
    current = ScratchTable(
        edges.filter(node != root).select(node.alias("node"), root.alias("root"))
    )
    while True:
        with current:
            parents = ScratchTable(
                current.rows.groupBy("node").agg(F.min("root").alias("root"))
            )
            relinked = ScratchTable(_relink_to_parents(current.rows, parents.rows))
        if relinked.rows.filter("has_moved").isEmpty():
            relinked.discard()
            return parents.rows
        parents.discard()
        current = relinked


def _relink_to_parents(edges: DataFrame, parents: DataFrame) -> DataFrame:
    joined = edges.join(parents.toDF("node", "parent"), "node").join(
        parents.toDF("root", "above"), "root", "left"
    )
    src = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
        F.col("parent")
    )
    dst = F.coalesce("above", "root")
    has_moved = (src != F.col("node")) | (dst != F.col("root"))
    return joined.filter(src != dst).select(
        F.greatest(src, dst).alias("node"),
        F.least(src, dst).alias("root"),
        has_moved.alias("has_moved"),
    )


def compute_spanning_forest(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce in-memory edges to ``(nodes, roots)``, a minimal edge list with the same connected components."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = endpoints[: len(src)]
    right = endpoints[len(src) :]
    roots = np.arange(len(nodes))
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[non_roots], nodes[roots[non_roots]]
