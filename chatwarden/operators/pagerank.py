"""PageRank with a proven bound on the relative error of each score.

The scores are proportional to the solution of `x = 1 + A x`, where `A` is the damped transition
matrix. Dangling nodes only affect the scale, which normalisation corrects. Iterations run in
blocks of one Spark query each. After each block, reduced-rank extrapolation combines its iterates
into a better starting point for the next, roughly halving the number of iterations.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatwarden.operators.frames import lookup_join
from chatwarden.sources.scratch import materialize, workspace

_STEPS_PER_BLOCK = 6
_ITERATE_COLUMNS = [f"x{step}" for step in range(_STEPS_PER_BLOCK + 1)]

# If no node's residual exceeds `e * (1 + x / path_length_bound)`, the relative error of each `x`
# is at most `2 * e`. Normalisation can double that; the rest is a safety margin for using the
# current estimate of `x`.
_ERROR_PER_RESIDUAL = 5


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return `(node, rank)` given distinct nodes and distinct `(node, target)` edges between them.

    The ranks sum to 1, and each is within the relative `tolerance` of its exact value.
    """
    with workspace(nodes.sparkSession, "page-rank") as store:
        state = store(nodes.select("node", F.lit(1.0).alias("x0")))
        n_nodes = state.count()
        if n_nodes:
            transitions = store(_build_transition_weights(state, store(edges), damping))
            path_length_bound, residual = (
                _mean_path_length_bound(n_nodes, damping),
                math.inf,
            )
            while residual > tolerance / _ERROR_PER_RESIDUAL:
                state, residual = _extrapolate(
                    store(_run_iteration_block(state, transitions)), path_length_bound
                )
        total = state.agg(F.sum("x0")).scalar()
        return materialize(
            state.select("node", (F.col("x0") / total).alias("rank")), "ranks"
        )


def _mean_path_length_bound(n_nodes: int, damping: float) -> float:
    """Return an upper bound on the mean path length of the rank contributions to any node."""
    return math.log(n_nodes / (1 - damping), 1 / damping) + 1 + 1 / (1 - damping)


def _build_transition_weights(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Weight the edges and add zero-weight self-loops to preserve each node's earlier iterates."""
    out_degrees = edges.groupBy("node").count()
    weighted_edges = lookup_join(edges, out_degrees, ["node"]).select(
        "node", "target", (damping / F.col("count")).alias("share")
    )
    return weighted_edges.union(nodes.select("node", "node", F.lit(0.0)))


def _run_iteration_block(state: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run one block of iterations from `x0`, keeping every iterate as a column."""
    is_self_loop = F.col("share") == 0
    for step in range(1, len(_ITERATE_COLUMNS)):
        previous_iterates = [
            F.max(F.when(is_self_loop, F.col(name))).alias(name)
            for name in _ITERATE_COLUMNS[:step]
        ]
        incoming_rank = F.sum(F.col("share") * F.col(_ITERATE_COLUMNS[step - 1]))
        state = (
            lookup_join(transitions, state, ["node"], "inner")
            .groupBy(F.col("target").alias("node"))
            .agg(*previous_iterates, (1 + incoming_rank).alias(_ITERATE_COLUMNS[step]))
        )
    return state


def _extrapolate(block: DataFrame, path_length_bound: float) -> tuple[DataFrame, float]:
    """Return the best starting `(node, x0)` for the next block and its maximum scaled residual."""
    iterates = [F.col(name) for name in _ITERATE_COLUMNS]
    residuals = [after - before for before, after in zip(iterates, iterates[1:])]
    scale = 1 + F.abs(iterates[-1]) / path_length_bound
    extrapolation_weights = _solve_extrapolation_weights(
        block, [residual / scale for residual in residuals]
    )
    baseline_weights = [0.0] * (_STEPS_PER_BLOCK - 1) + [1.0]

    def residual_norms(weights: Sequence[float]) -> Column:
        abs_residual = F.abs(_weighted_sum(weights, residuals))
        return F.struct(
            F.sum(abs_residual).alias("total"),
            F.max(abs_residual / scale).alias("largest"),
        )

    # Plain iteration always reduces the total residual, so picking the better result must converge.
    norms, weights = min(
        zip(
            block.agg(
                residual_norms(extrapolation_weights), residual_norms(baseline_weights)
            ).first(),
            (extrapolation_weights, baseline_weights),
        )
    )
    return (
        block.select("node", _weighted_sum(weights, iterates[1:]).alias("x0")),
        norms.largest,
    )


def _solve_extrapolation_weights(
    block: DataFrame, residuals: Sequence[Column]
) -> list[float]:
    """Return the weights, summing to 1, that minimise the combined residual's sum of squares."""
    n_residuals = len(residuals)
    rows, columns = np.triu_indices(n_residuals)
    inner_products = block.agg(
        *(F.sum(residuals[i] * residuals[j]) for i, j in zip(rows, columns))
    )
    gram = np.zeros((n_residuals, n_residuals))
    gram[rows, columns] = gram[columns, rows] = tuple(inner_products.first())
    # Express the last weight as 1 minus the others to make the problem unconstrained.
    basis = np.vstack([np.eye(n_residuals - 1), -np.ones(n_residuals - 1)])
    free_weights = np.linalg.lstsq(
        basis.T @ gram @ basis, -basis.T @ gram[:, -1], rcond=1e-12
    )[0]
    return [*free_weights.tolist(), 1 - float(free_weights.sum())]


def _weighted_sum(weights: Sequence[float], columns: Sequence[Column]) -> Column:
    return sum(weight * column for weight, column in zip(weights, columns, strict=True))
