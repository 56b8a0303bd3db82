"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendspark.functions.sql import named_columns
from lendspark.operators.joins import lookup_join
from lendspark.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node in the two-column `edges`. A root is its component's smallest node.

    Each step is a per-node min aggregation and a join, so no task collects a node's adjacency list, and the edge
    count never grows. Each step's result is materialized in the shared directory.
    """
    src, dst = edges.columns
    graph = _orient_edges(edges, src, dst)
    while not _is_star_forest(graph):
        # Link each node's larger neighbours to its minimum (large-star), then the smaller ones and itself (small-star).
        graph = _orient_edges(
            lookup_join(graph, _min_root_per_node(graph, "root"), ["root"], "left"),
            "node",
            "nvl(least, root)",
        )
        edges_with_min_root = lookup_join(
            graph, _min_root_per_node(graph, "node"), ["node"]
        )
        graph = _orient_edges(
            edges_with_min_root, "IF(root = least, node, root)", "least"
        )
    return graph


def _orient_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    oriented_edges = edges.select(
        *named_columns(node=f"greatest({src}, {dst})", root=f"least({src}, {dst})")
    )
    return materialize(oriented_edges.filter("node <> root").distinct())


def _min_root_per_node(edges: DataFrame, join_key: str) -> DataFrame:
    return (
        edges.groupBy("node")
        .agg(*named_columns(least="min(root)"))
        .withColumnRenamed("node", join_key)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, TRUE, root, FALSE) AS (node, has_root)"
    )
    return (
        endpoints.groupBy("node")
        .agg(*named_columns(unsettled="any(has_root) AND count(*) > 1"))
        .filter("unsettled")
        .isEmpty()
    )
