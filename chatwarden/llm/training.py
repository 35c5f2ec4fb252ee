"""Shared training utilities for the classifiers: stratified sampling and an L-BFGS optimiser."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatwarden.operators.frames import lookup_join
from chatwarden.operators.scans import prefix_scan


def labelled_sample(
    df: DataFrame, labels: DataFrame, key: str, per_class: int
) -> DataFrame:
    """Sample at most `per_class` rows of `df` per label, adding `label` and `weight` columns.

    `labels` has the columns `key` and `label`; rows with a null in either and duplicates are
    dropped. Sampling is deterministic because it uses a hash of the key. `weight` is the number
    of labelled rows that each sampled row represents.
    """
    valid_labels = labels.select(key, "label").dropna().distinct()
    with_counts = lookup_join(
        valid_labels, valid_labels.groupBy("label").count(), ["label"], "inner"
    )
    # Scale the hash to about one row per bucket, so bucket ranges are evenly populated.
    bucket = F.floor(F.pmod(F.xxhash64(key), F.lit(2**52)) / 2**52 * F.col("count"))
    candidates = with_counts.withColumns({"lot": bucket, "rank": F.lit(1)}).filter(
        bucket < 2 * per_class + 50
    )
    sampled_keys = (
        prefix_scan(
            candidates,
            ["label"],
            "lot",
            {"rank": F.sum},
            (6,),
            tiebreak=[key],
            inclusive=True,
        )
        .filter(F.col("rank") <= per_class)
        .select(
            key,
            "label",
            F.greatest(F.col("count") / per_class, F.lit(1.0)).alias("weight"),
        )
    )
    return df.join(F.broadcast(sampled_keys), key).dropDuplicates([key, "label"])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_params: int,
    non_negative: np.ndarray | bool = False,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimise a convex `objective`, which returns its loss and gradient, using L-BFGS.

    Parameters flagged in `non_negative` are bounded below by zero. Optimisation starts at zero and
    stops when the relative loss reduction over the last five iterations falls below `tolerance`.
    """
    params = np.zeros(n_params)
    loss, gradient = objective(params)
    losses, history = [loss], []
    while len(losses) <= 5 or losses[-6] - loss > tolerance * max(abs(loss), 1.0):
        is_free = ~(non_negative & (params <= 0) & (gradient > 0))
        step = -_newton_step(gradient * is_free, history, is_free)
        while True:
            trial = np.where(non_negative, np.maximum(params + step, 0), params + step)
            trial_loss, trial_gradient = objective(trial)
            if (
                trial_loss <= loss + 1e-4 * min(gradient @ (trial - params), 0)
                or not step.any()
            ):
                break
            step /= 4
        history = [*history[-9:], (trial - params, trial_gradient - gradient)]
        params = trial
        loss = trial_loss
        gradient = trial_gradient
        losses.append(loss)
    return params


def _newton_step(
    gradient: np.ndarray,
    history: list[tuple[np.ndarray, np.ndarray]],
    is_free: np.ndarray,
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian of the free parameters.

    Uses the L-BFGS two-loop recursion over parameter differences `s` and gradient differences `y`.
    """
    pairs = [(s * is_free, y * is_free) for s, y in history]
    pairs = [(s, y) for s, y in pairs if s @ y > 1e-12]
    if not pairs:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    step, alphas = gradient, []
    for s, y in reversed(pairs):
        alphas.append(s @ step / (s @ y))
        step = step - alphas[-1] * y
    s, y = pairs[-1]
    step = step * (s @ y) / (y @ y)
    for (s, y), alpha in zip(pairs, reversed(alphas), strict=True):
        step = step + (alpha - y @ step / (s @ y)) * s
    return step
