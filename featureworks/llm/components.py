"""Connected components, either distributed or in memory for small graphs within a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from featureworks.operators.skew import join_lookup_salted
from featureworks.runtime.scratch import ScratchTable


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the minimum node in its component.

    Roots have no row of their own. Large-star and small-star steps alternate until every component
    is a star (Kiveris et al., 2014), which takes O(log^2 n) rounds even for a chain and never adds
    edges. Each step is materialized and aggregates only minima, so a component does not have to
    fit in a single task.
    """
    pairs_df = edges.toDF("a", "b").where("a != b")
    directed_edges = pairs_df.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    current_table = ScratchTable.of(directed_edges.distinct())
    while not _is_star_forest(current_table.rows):
        for step in (_large_star, _small_star):
            previous_table = current_table
            current_table = ScratchTable.of(step(current_table.rows).distinct())
            previous_table.free()
    return current_table.rows


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return ``roots`` (each node's minimum connected node) updated with the given edges."""
    while (unmerged := roots[left] != roots[right]).any():
        left, right = left[unmerged], right[unmerged]
        endpoint_roots = (roots[left], roots[right])
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _min_neighbours(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root")).toDF(key, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined_df = join_lookup_salted(edges, _min_neighbours(edges, "root"), "root")
    return joined_df.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = join_lookup_salted(edges, _min_neighbours(edges, "node"), "node")
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined_df.select(node.alias("node"), col("least").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a root has exactly one and is not itself a root."""
    endpoints_df = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        count_if("has_root").alias("roots"), count("*").alias("ends")
    )
    return (
        degrees_df.agg(count_if((col("roots") > 0) & (col("ends") > 1))).first()[0] == 0
    )
