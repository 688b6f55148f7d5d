"""Weighted PageRank, with one shuffle per iteration."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, expr

from stallbook.functions.measures import exprs
from stallbook.runtime import (
    checkpoint,
    create_isolated_session,
    materialize_to_parquet,
)

DAMPING = 0.85
EDGES_PER_TASK = 250_000
ITERATIONS_PER_EXTRAPOLATION = 12


def _run_iteration(
    ranks: DataFrame, non_hub_edges: DataFrame, hub_edges: DataFrame | None, hubs: list
) -> DataFrame:
    joined = non_hub_edges.join(ranks.hint("shuffle_hash"), "node")
    if hubs:
        joined = joined.union(
            hub_edges.join(broadcast(ranks.filter(col("node").isin(hubs))), "node")
        )
    contributions = joined.selectExpr("target AS node", "share * rank AS part").groupBy(
        "node"
    )
    return checkpoint(
        contributions.agg(expr(f"{1 - DAMPING}D + {DAMPING}D * sum(part) AS rank"))
    )


def _extrapolate(iterates: list[DataFrame]) -> tuple[DataFrame, float]:
    """Apply reduced rank extrapolation and return the extrapolated ranks and the residual norm.

    The result is the linear combination of successive iterates that minimizes the relative residual. Only
    one inner product per pair of iterations is collected to the driver.
    """
    steps = len(iterates) - 1
    unioned = reduce(
        DataFrame.union,
        (ranks.selectExpr("*", f"{n} AS step") for n, ranks in enumerate(iterates)),
    )
    history = checkpoint(
        unioned.groupBy("node").agg(
            expr("sort_array(collect_list((step, rank))).rank AS x")
        )
    )
    deltas = history.selectExpr(
        *(
            f"(x[{n + 1}] - x[{n}]) / greatest(x[{steps}], 1) AS d{n}"
            for n in range(steps)
        )
    )
    upper = np.triu_indices(steps)
    gram_matrix = np.zeros((steps, steps))
    gram_matrix[upper] = deltas.selectExpr(
        *(f"coalesce(sum(d{i} * d{j}), 0)" for i, j in zip(*upper))
    ).first()
    gram_matrix += np.triu(gram_matrix, 1).T
    norms = np.sqrt(np.diag(gram_matrix))
    if norms.min() == 0:
        return iterates[-1], 0.0
    weights = (
        np.linalg.solve(
            gram_matrix / np.outer(norms, norms) + 1e-13 * np.eye(steps), 1 / norms
        )
        / norms
    )
    rank_sql = " + ".join(
        f"{weight!r}D * x[{n}]"
        for n, weight in enumerate((weights / weights.sum()).tolist(), 1)
    )
    return history.selectExpr("node", f"{rank_sql} AS rank"), abs(weights.sum()) ** -0.5


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    tolerance: float = 1e-7,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Compute each ``node``'s PageRank as ``strength``, normalized to a mean of 1.

    ``edges`` must contain distinct (node, target) pairs with a ``weight``. Edges are co-partitioned with the
    ranks once and never reshuffled. To handle skew, the edges of hubs (nodes with more than ``edges_per_task``
    outgoing edges) are partitioned by target and their ranks are broadcast, at most one broadcast row per task.

    Dangling nodes distribute their rank uniformly. That only scales the solution, so it is handled by the
    final division by the mean. Extrapolation saves over half of the iterations needed to bring the
    residual norm below ``tolerance``.
    """
    num_tasks = edges.count() // edges_per_task + 2
    # Disable AQE, which would partition each iteration differently and so reshuffle the edges.
    fixed_partitioning = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_tasks),
    }
    outgoing = edges.groupBy("node").agg(
        *exprs("sum(weight) AS outgoing", "count(*) AS degree")
    )
    hubs = (
        [hub.node for hub in outgoing.filter(f"degree > {edges_per_task}").collect()]
        if num_tasks > 2
        else []
    )
    normalized_edges = edges.join(outgoing, "node").selectExpr(
        "node", "target", "weight / outgoing AS share"
    )
    # Zero-weight self-loops keep nodes without incoming edges in the output of each iteration.
    all_edges = normalized_edges.union(nodes.selectExpr("node", "node", "0D"))
    all_edges = materialize_to_parquet(
        all_edges,
        reader=create_isolated_session(edges.sparkSession, fixed_partitioning),
    )
    is_hub = col("node").isin(hubs)

    non_hub_edges = checkpoint(all_edges.filter(~is_hub).repartition("node"))
    hub_edges = (
        checkpoint(all_edges.filter(is_hub).repartition("target")) if hubs else None
    )
    ranks = checkpoint(all_edges.groupBy("node").agg(expr("1D AS rank")))
    residual = np.inf
    while residual > tolerance:
        iterates = [ranks]
        for _ in range(ITERATIONS_PER_EXTRAPOLATION):
            iterates.append(
                _run_iteration(iterates[-1], non_hub_edges, hub_edges, hubs)
            )
        ranks, residual = _extrapolate(iterates)
    (mean,) = ranks.agg(avg("rank")).first()
    return materialize_to_parquet(
        ranks.select("node", (col("rank") / mean).alias("strength")),
        reader=edges.sparkSession,
    )
