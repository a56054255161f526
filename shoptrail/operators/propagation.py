"""Propagates values along weighted edges until convergence, as in random-walk models.

The values satisfy ``value(n) = base(n) + sum of weight * value(m) over the edges from m to n``.
Plain fixed-point iteration needs one shuffle per step and converges slowly when walks are long.
Each cycle therefore applies reduced rank extrapolation (Sidi, 1991): it computes a few successive
estimates and takes the linear combination with the smallest residual. Only a small matrix of inner
products is collected to the driver.
"""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.skew import HOT_KEY_ROWS, compute_min_tasks, salted_join
from shoptrail.session import IterationCheckpoints, materialize, scratch_scope

STEPS_PER_CYCLE = 16
EDGES_PER_TASK = 3_000_000
# A cycle that starts within this factor of the tolerance runs half as many steps.
NEAR_CONVERGENCE_FACTOR = 100
MAX_CYCLES = 500


class ConvergenceError(RuntimeError):
    """Raised when the values fail to converge and would therefore be incorrect."""


def propagate_until_converged(
    nodes: DataFrame,
    edges: DataFrame,
    tolerance: float = 1e-9,
    edges_per_salt: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Compute the ``value`` of each ``node`` to within about ``tolerance * (1 + value)``.

    ``nodes`` has columns ``node`` and ``base``; ``edges`` has ``source``, ``target`` and
    ``weight``, and both endpoints must exist in ``nodes``. Nodes with a high out-degree are salted
    once, and the salts are reused in every step.
    """
    salt_counts_df = edges.groupBy(F.col("source").alias("node")).agg(
        F.ceil(F.count("*") / edges_per_salt).alias("salts")
    )
    initial_df = nodes.join(salt_counts_df, "node", "left").selectExpr(
        "node", "coalesce(salts, 1) AS salts", "double(base) AS value"
    )
    with scratch_scope(nodes.sparkSession) as retain_result:
        initial_df = materialize(initial_df)
        hot_nodes_df = initial_df.filter("salts > 1").selectExpr(
            "node AS source", "salts"
        )
        salted_edges_df = salted_join(
            edges, hot_nodes_df, ["source"], "left"
        ).selectExpr(
            "source",
            "pmod(xxhash64(target), coalesce(salts, 1)) AS salt",
            "target",
            "weight",
        )
        # Self-loops supply each node's base and salt count, so a step scans the values only once.
        self_loops_df = initial_df.selectExpr(
            "node AS source", "0 AS salt", "node AS target", "value AS base"
        )
        edges_df = materialize(
            salted_edges_df.unionByName(self_loops_df, allowMissingColumns=True)
        )
        # Pre-partition the edges by join key to avoid reshuffling them. A step shuffles one
        # partial sum per target and task.
        edges_df = edges_df.repartition(
            compute_min_tasks(edges_df, EDGES_PER_TASK), "source", "salt"
        )
        edges_df = edges_df.sortWithinPartitions("source", "salt").persist()
        try:
            # Spark only uses the cached partitioning and sort order once the cache is populated.
            edges_df.count()
            return retain_result(_iterate(initial_df, edges_df, tolerance))
        finally:
            edges_df.unpersist()


def _iterate(initial_df: DataFrame, edges_df: DataFrame, tolerance: float) -> DataFrame:
    values_df = initial_df
    num_steps = STEPS_PER_CYCLE
    checkpoints = IterationCheckpoints(initial_df.sparkSession)
    for _ in range(MAX_CYCLES):
        with scratch_scope(initial_df.sparkSession):
            estimates = [values_df.select("node", "salts", "value")]
            for _ in range(num_steps):
                estimates.append(materialize(_step(estimates[-1], edges_df)))
            values_df = checkpoints.advance(
                _extrapolate(materialize(_pivot_estimates(estimates)), num_steps)
            )
        (error,) = values_df.selectExpr(
            "coalesce(max(error / (1 + abs(value))), 0)"
        ).first()
        if error <= tolerance:
            return values_df.select("node", "value")
        num_steps = (
            STEPS_PER_CYCLE // 2
            if error < tolerance * NEAR_CONVERGENCE_FACTOR
            else STEPS_PER_CYCLE
        )
    raise ConvergenceError(f"the values still move after {MAX_CYCLES} cycles")


def _step(values_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Compute the next estimate of each node's ``value``."""
    salts_expr = "max(if(base IS NULL, NULL, salts)) AS salts"
    next_value_expr = "sum(coalesce(base, weight * value)) AS value"
    return (
        values_df.selectExpr(
            "node AS source", "explode(sequence(0, salts - 1)) AS salt", "*"
        )
        .join(edges_df, ["source", "salt"])
        .groupBy(F.col("target").alias("node"))
        .agg(F.expr(salts_expr), F.expr(next_value_expr))
    )


def _pivot_estimates(estimates: list[DataFrame]) -> DataFrame:
    """Pivot successive estimates into one row per node, with columns ``x0``, ``x1`` and so on."""
    step_dfs = [df.withColumn("step", F.lit(step)) for step, df in enumerate(estimates)]
    pivot_exprs = [
        f"max(if(step = {step}, value, NULL)) AS x{step}"
        for step in range(len(estimates))
    ]
    # Map-side aggregation would only widen the rows, since a task sees each node once.
    by_node = reduce(DataFrame.union, step_dfs).repartition("node").groupBy("node")
    return by_node.agg(F.max("salts").alias("salts"), *map(F.expr, pivot_exprs))


def _extrapolate(estimates_df: DataFrame, num_steps: int) -> DataFrame:
    """Return each node's extrapolated ``value`` and its estimated ``error``.

    The error scales with the extrapolation distance: a large distance indicates slow convergence,
    where a small residual can still hide a large error.
    """
    deltas = [f"(x{step + 1} - x{step})" for step in range(num_steps)]
    upper_indices = np.triu_indices(len(deltas))
    inner_product_exprs = [
        f"coalesce(sum({deltas[i]} * {deltas[j]}), 0)" for i, j in zip(*upper_indices)
    ]
    gram = np.zeros((len(deltas), len(deltas)))
    gram[upper_indices] = gram.T[upper_indices] = estimates_df.selectExpr(
        *inner_product_exprs
    ).first()
    weights = _solve_extrapolation_weights(gram)
    weight_literals = [f"{weight:.17e}D" for weight in weights]
    value_expr = " + ".join(
        f"{weight} * x{step + 1}" for step, weight in enumerate(weight_literals)
    )
    residual_expr = " + ".join(
        f"{weight} * {delta}" for weight, delta in zip(weight_literals, deltas)
    )
    steps_skipped = abs(weights @ np.arange(1 - len(weights), 1))
    error_expr = f"abs({residual_expr}) * {1 + steps_skipped:.17e}D"
    return estimates_df.selectExpr(
        "node", "salts", f"{value_expr} AS value", f"{error_expr} AS error"
    )


def _solve_extrapolation_weights(gram: np.ndarray) -> np.ndarray:
    """Given a Gram matrix, find weights that sum to 1 and minimize the combined vector's norm."""
    identity = np.eye(len(gram))
    norms = np.sqrt(gram.diagonal())
    latest_only_weights = identity[-1]
    if not norms.all():
        return latest_only_weights
    cosines = gram / np.outer(norms, norms) + 1e-14 * identity
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    weights /= weights.sum()
    # Extrapolation gains little on a long chain of nodes, where plain iteration converges fastest.
    should_extrapolate = weights @ gram @ weights < min(gram[-1, -1], gram[0, 0] / 16)
    return weights if should_extrapolate else latest_only_weights
