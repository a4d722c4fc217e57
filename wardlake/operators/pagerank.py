"""Weighted PageRank using iterative joins.

Scores are proportional to the solution of x = 1 + damping * P^T x, where dangling nodes contribute
nothing. Solving this system and normalizing at the end avoids a global sum in every iteration. Each
Spark job runs several iterations. Between jobs, reduced rank extrapolation combines the iterates to
cancel their slowest-decaying errors, which saves many iterations.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.joins import lookup
from wardlake.operators.unions import union_all
from wardlake.sources import materialize, materialize_measured

STEPS_PER_JOB = 8


def _build_sharded_links(
    nodes: DataFrame, edges: DataFrame, edges_per_shard: int
) -> DataFrame:
    """Return edges with weights normalized per source as ``share``, sharding those of high-degree nodes.

    Every node also gets a zero-weight self-loop, which keeps the node and its ``shards`` count in the
    result of each iteration.
    """
    num_shards = F.ceil(F.count("*") / edges_per_shard)
    source_stats = materialize(
        edges.groupBy("node").agg(
            F.sum("weight").alias("total"), num_shards.alias("shards")
        )
    )
    weighted_links = lookup(edges, source_stats, "node").selectExpr(
        "node",
        "target",
        "weight / total AS share",
        "pmod(xxhash64(target), shards) AS shard",
    )
    self_loops = nodes.join(source_stats, "node", "left").selectExpr(
        "node",
        "node AS target",
        "0D AS share",
        "0L AS shard",
        "coalesce(shards, 1) AS own_shards",
    )
    return union_all([weighted_links, self_loops])


def _run_iteration(
    links: DataFrame, scores: DataFrame, step: int, damping: float, sharded: bool
) -> DataFrame:
    """Add the next iterate as column ``x<step>``, keeping the earlier ones."""
    if sharded:
        scores = scores.selectExpr("*", "explode(sequence(0, shards - 1)) AS shard")
    previous_iterates = [
        F.expr(f"max(nvl2(own_shards, x{i}, NULL)) AS x{i}") for i in range(step)
    ]
    next_iterate = F.expr(f"1 + {damping!r}D * sum(share * x{step - 1}) AS x{step}")
    # Use a shuffle hash join to avoid sorting the much larger links table in every iteration.
    return (
        links.join(
            scores.hint("shuffle_hash"), ["node", "shard"] if sharded else "node"
        )
        .groupBy(F.col("target").alias("node"))
        .agg(F.max("own_shards").alias("shards"), *previous_iterates, next_iterate)
    )


def _extrapolation_weights(inner_products: list[float]) -> np.ndarray:
    """Return weights that sum to 1 and minimize the combined residual, given the inner products of the step deltas."""
    gram = np.reshape(inner_products, (STEPS_PER_JOB, STEPS_PER_JOB))
    scale = 1 / np.sqrt(np.diag(gram))
    weights = scale * np.linalg.solve(
        gram * np.outer(scale, scale) + 1e-14 * np.eye(STEPS_PER_JOB), scale
    )
    return weights / weights.sum()


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    edges_per_shard: int = 1_000_000,
) -> DataFrame:
    """Return the PageRank ``score`` of each ``node``.

    ``edges`` has source, target and weight columns, and both endpoints must be in ``nodes``. Scores sum
    to 1. Iteration stops when no score's relative change in a step exceeds ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    links = _build_sharded_links(
        nodes.toDF("node"), edges.toDF("node", "target", "weight"), edges_per_shard
    )
    links, link_metrics = materialize_measured(links, sharded=F.max("own_shards") > 1)
    scores = links.filter("own_shards IS NOT NULL").selectExpr(
        "node", "own_shards AS shards"
    )
    scores = scores.withColumn("x0", F.lit(1 / (1 - damping)))

    iterates = [f"x{step}" for step in range(1, STEPS_PER_JOB + 1)]
    deltas = [f"(x{step + 1} - x{step})" for step in range(STEPS_PER_JOB)]
    metric_exprs = {
        "products": F.expr(
            f"array({', '.join(f'sum({a} * {b})' for a in deltas for b in deltas)})"
        ),
        "total_change": F.expr(f"sum(abs({deltas[-1]}))"),
        "largest_change": F.expr(
            f"coalesce(max(abs({deltas[-1]}) / greatest({iterates[-1]}, 1)), 0)"
        ),
        "total": F.sum(iterates[-1]),
    }
    use_extrapolation = True
    change_bound = float("inf")
    while True:
        for step in range(1, STEPS_PER_JOB + 1):
            scores = _run_iteration(links, scores, step, damping, link_metrics.sharded)
        scores, metrics = materialize_measured(scores, **metric_exprs)
        if metrics.largest_change <= tolerance:
            return scores.select(
                "node", (F.col(iterates[-1]) / metrics.total).alias("score")
            )
        # Plain iteration is guaranteed to converge, so disable extrapolation if it ever misses that rate.
        use_extrapolation &= metrics.total_change <= change_bound
        change_bound = metrics.total_change * damping**STEPS_PER_JOB
        next_x0 = F.col(iterates[-1])
        if use_extrapolation:
            next_x0 = sum(
                float(weight) * F.col(x)
                for weight, x in zip(_extrapolation_weights(metrics.products), iterates)
            )
        scores = scores.select("node", "shards", next_x0.alias("x0"))
