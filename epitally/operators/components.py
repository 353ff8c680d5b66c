"""Connected components for graphs of any size and diameter.

Implements the alternating large-star and small-star contraction from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). It converges in few iterations even on long chains and
never increases the edge count. Before each iteration, every task also contracts its local edges
into stars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, nvl

from epitally.operators.joins import null_safe_join
from epitally.operators.kernels import collapse_edges
from epitally.session import materialize

_EDGE_SCHEMA = "node bigint, parent bigint"
# Larger partitions allow more local contraction, which reduces the number of iterations.
_EDGES_PER_TASK = 500_000


def with_component(
    nodes: DataFrame, id_col: str, edges: DataFrame, name: str
) -> DataFrame:
    """Add the minimum id of each node's component. ``edges`` must have two bigint columns."""
    roots = _find_connected_components(edges).toDF(id_col, name)
    return nodes.join(roots, id_col, "left").withColumn(name, nvl(name, id_col))


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Return every non-root node with its component's root (the minimum id) as ``parent``."""
    edges = materialize(edges.toDF("node", "parent").filter("node != parent"))
    num_partitions = edges.count() // _EDGES_PER_TASK + 1
    while True:
        rebalanced = edges.hint("rebalance", "parent").coalesce(num_partitions)
        # A retried task may contract its edges differently, so materialize them before any shuffle.
        edges = materialize(rebalanced.mapInArrow(collapse_edges, _EDGE_SCHEMA))
        if _has_converged(edges):
            return edges.distinct()
        edges = _small_star(_large_star(edges))


def _has_converged(edges: DataFrame) -> bool:
    """Return True if no node has two different parents, or both a parent and a child."""
    endpoints = edges.selectExpr("stack(2, node, parent, parent, parent) AS (id, root)")
    node_status = endpoints.groupBy("id").agg(
        expr("min(root) < max(root) AS is_unsettled")
    )
    return node_status.filter("is_unsettled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to that parent's minimum parent, if it has one."""
    min_parents = _find_min_parents(edges).withColumnRenamed("node", "parent")
    joined = null_safe_join(edges, min_parents, ["parent"], "left")
    return materialize(joined.selectExpr("node", "nvl(lowest, parent) AS parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its minimum parent."""
    return null_safe_join(edges, _find_min_parents(edges), ["node"]).selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    )


def _find_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(expr("min(parent) AS lowest"))
