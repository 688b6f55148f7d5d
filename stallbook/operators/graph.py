"""Iterative graph algorithms built on joins and aggregations. Each runs to convergence, with no iteration limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from stallbook.functions.measures import exprs
from stallbook.runtime import RollingCheckpoint, materialize_to_parquet


def find_ancestors(parents: DataFrame) -> DataFrame:
    """Pair each ``node`` with itself and every ``ancestor`` reachable through ``parent``. Handles cycles.

    Uses path doubling, so a depth of d takes about log2(d) iterations.
    """
    paths = parents.selectExpr(
        "node", "posexplode(array(node, parent)) AS (steps, ancestor)"
    ).dropna()
    depth = 1
    while True:
        frontier = paths.filter(f"steps = {depth}").selectExpr(
            "node", "ancestor AS via"
        )
        extensions = paths.selectExpr(
            "node AS via", f"steps + {depth} AS steps", "ancestor"
        )
        extended_paths = paths.unionByName(frontier.join(extensions, "via").drop("via"))
        paths = materialize_to_parquet(
            extended_paths.groupBy("node", "ancestor").agg(
                F.min("steps").alias("steps")
            )
        )
        depth *= 2
        if paths.filter(f"steps = {depth}").isEmpty():
            return paths.select("node", "ancestor")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``hub``, the minimum of each node and its neighbours.

    Grouping by a struct forces a separate shuffle for the aggregation. Without it, Spark can't split the
    skewed join partition of a high-degree node.
    """
    min_neighbours = edges.groupBy(struct("node").alias("own")).agg(
        F.min("other").alias("other")
    )
    return edges.join(
        min_neighbours.selectExpr("own.node", "least(own.node, other) AS hub"), "node"
    )


def _large_star_small_star(edges: DataFrame) -> DataFrame:
    """Run one large-star step followed by one small-star step.

    Large-star links each node's larger neighbours to the minimum of its neighbourhood. Small-star does
    the same for the node itself and its smaller neighbours.
    """
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        "other > node"
    )
    edges = larger_neighbours.selectExpr("other AS node", "hub AS other").distinct()
    return (
        _with_min_neighbour(edges)
        .selectExpr("if(other = hub, node, other) AS node", "hub AS other")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(*exprs("min(other) AS least", "count(*) AS degree"))
    )
    return nodes.filter("least < node AND degree > 1").isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, the minimum reachable node.

    The minimum node of each component is omitted. Edges are redirected to smaller nodes until the graph is
    a star forest, which takes a logarithmic number of iterations even on long chains (Kiveris et al.,
    "Connected components in MapReduce and beyond", 2014).
    """
    edges = (
        edge_list.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
    )
    edge_checkpoint = RollingCheckpoint(edges)
    while True:
        edge_checkpoint.advance(_large_star_small_star)
        if _is_star_forest(edge_checkpoint.rows):
            return edge_checkpoint.rows.withColumnRenamed("other", "component")
