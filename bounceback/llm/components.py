"""Connected components using the alternating large-star/small-star method (Kiveris et al., 2014).

Each step computes a per-node minimum, which is partially aggregated before the shuffle, and a join,
where adaptive query execution splits partitions skewed by high-degree nodes. The number of steps
grows logarithmically with the number of nodes.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bounceback.sources.scratch import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Given ``left``/``right`` edges, map each ``node`` to ``root``, its component's minimum node.

    Root nodes have no row of their own in the result.
    """
    edges_df = materialize(_orient_edges(pairs_df, "left", "right").distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star_step(_large_star_step(edges_df)))
    return edges_df


def local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute non-root nodes and their roots for a task's edges, so only these are shuffled."""
    nodes, endpoints = np.unique([left, right], return_inverse=True)
    root = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while np.not_equal(*root[endpoints]).any():
        np.minimum.at(root, endpoints.ravel(), np.tile(root[endpoints].min(axis=0), 2))
        root = root[root]
    is_non_root = nodes[root] < nodes
    return nodes[is_non_root], nodes[root[is_non_root]]


def _orient_edges(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Direct edges from the larger endpoint (``node``) to the smaller (``root``); drop loops."""
    endpoints = F.greatest(left_col, right_col).alias("node"), F.least(
        left_col, right_col
    ).alias("root")
    return df.select(*endpoints).where("node != root")


def _large_star_step(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("root")).toDF("root", "least")
    joined_df = edges_df.join(min_neighbour_df, "root", "left")
    return joined_df.select("node", F.coalesce("least", "root").alias("root"))


def _small_star_step(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("root").alias("least"))
    neighbour_edges_df = _orient_edges(
        edges_df.join(min_neighbour_df, "node"), "root", "least"
    )
    return neighbour_edges_df.union(
        _orient_edges(min_neighbour_df, "node", "least")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: every non-root node appears in exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) as (node, has_root)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("edges"), F.max("has_root").alias("leaf")
    )
    return degrees_df.where("leaf and edges > 1").count() == 0
