"""Connected components over bigint ids, for graphs with long chains and very large stars.

Every edge points from a ``child`` to a smaller ``parent``. Small-star and large-star steps
alternate until each component is a star around its smallest node (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014). Neither step adds edges, and each iteration roughly
halves the length of a chain.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from lapsewatch.operators.skew import with_group_aggregates
from lapsewatch.sources.scratch import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each endpoint of edges ``(a, b)``, ignoring self-loops.

    ``component`` is the smallest id reachable from the node. Converged components are removed from
    the working set, so later iterations process only the few long chains.
    """
    pending = edges.where("a != b").selectExpr(
        "greatest(a, b) AS child", "least(a, b) AS parent"
    )
    pending = checkpoint(pending.distinct())
    converged = [pending.limit(0)]
    while pending.count():
        updated = checkpoint(_large_star(_small_star(pending)).distinct())
        converged.append(updated.where("finished").drop("finished"))
        pending = updated.where("NOT finished").drop("finished")

    leaves = reduce(DataFrame.union, converged).toDF("node", "component")
    return leaves.union(
        leaves.select("component").distinct().select("component", "component")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each child and its other parents to its smallest parent. A ``leaf`` has degree 1."""
    aggs = {"lowest": F.min("parent"), "degree": count("*")}
    children = with_group_aggregates(
        _symmetrise_edges(edges), ["node"], "other", aggs
    ).where("node = child")
    return children.selectExpr(
        "if(parent = lowest, child, parent) AS child",
        "lowest AS parent",
        "degree = 1 AS leaf",
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect a node's children to its smallest parent. A root with only leaves is ``finished``."""
    aggs = {
        "lowest": F.min("parent"),
        "finished": expr("bool_and(leaf AND node = parent)"),
    }
    parents = with_group_aggregates(
        _symmetrise_edges(edges), ["node"], "other", aggs
    ).where("node = parent")
    return parents.selectExpr("child", "lowest AS parent", "finished")


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "*", "stack(2, child, parent, parent, child) AS (node, other)"
    )
