"""Tree-structured conditional random field, with exact marginals by sum-product message passing.

Node potentials depend on the node's features, and edge potentials on the parent and child states.
Computation is vectorised across trees, one depth level at a time.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from chatwarden.llm.training import minimise


@dataclass(frozen=True)
class Forest:
    """A batch of trees, stored as `parents` (-1 for a root) and `depths` in depth-first order."""

    parents: np.ndarray
    depths: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, starting at depth 1 and preserving node order."""
        order = np.argsort(self.depths, kind="stable")
        return np.split(order, np.flatnonzero(np.diff(self.depths[order])) + 1)[1:]

    def add_to_parents(
        self, totals: np.ndarray, level: np.ndarray, values: np.ndarray
    ) -> None:
        """Add the `values` of one level's nodes to their parents' `totals` in place."""
        parents = self.parents[level]
        group_starts = np.flatnonzero(np.diff(parents, prepend=-1))
        totals[parents[group_starts]] += np.add.reduceat(values, group_starts)

    def sum_below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and all its descendants."""
        totals = values.astype(np.float64)
        for level in reversed(self.levels):
            self.add_to_parents(totals, level, totals[level])
        return totals

    def sum_above(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and all its ancestors."""
        totals = values.astype(np.float64)
        for level in self.levels:
            totals[level] += totals[self.parents[level]]
        return totals


@dataclass(frozen=True)
class Beliefs:
    """Inference result: `[node, state]` marginals, expected `[parent, child]` state counts, ln Z."""

    marginals: np.ndarray
    edge_counts: np.ndarray
    log_partition: float


@dataclass(frozen=True)
class TreeModel:
    """Log-potentials indexed by `[feature, state]` and `[parent state, child state]`."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def infer(self, forest: Forest, features: np.ndarray) -> Beliefs:
        """Run upward-downward belief propagation. `features` holds each node's feature indices."""
        inside = np.zeros((len(features), len(self.edge_weights)))
        for column in features.T:
            inside += self.node_weights.take(column, axis=0)
        edge_potentials = np.exp(self.edge_weights)
        for level in reversed(forest.levels):
            row_max, scores = _shifted_exp(inside[level])
            forest.add_to_parents(
                inside, level, row_max + np.log(scores @ edge_potentials.T)
            )
        row_max, scores = _shifted_exp(inside)
        totals = scores.sum(axis=1, keepdims=True)
        marginals = scores / totals
        edge_counts = np.zeros_like(edge_potentials)
        for level in forest.levels:
            # Divide this child's message out of the parent's marginal.
            outside = marginals[forest.parents[level]] / (
                scores[level] @ edge_potentials.T
            )
            marginals[level] = scores[level] * (outside @ edge_potentials)
            edge_counts += edge_potentials * (outside.T @ scores[level])
        return Beliefs(
            marginals, edge_counts, (row_max + np.log(totals))[forest.parents < 0].sum()
        )

    @classmethod
    def fit(
        cls,
        forest: Forest,
        features: np.ndarray,
        states: np.ndarray,
        shape: tuple[int, int],
        l2_penalty: float = 0.3,
    ) -> "TreeModel":
        """Fit to `states` by L2-regularised maximum likelihood; `shape` is (features, states)."""
        n_features, n_states = shape
        is_child = forest.parents >= 0
        feature_ids = features.ravel()

        def sum_by_feature(state_probs: np.ndarray) -> np.ndarray:
            repeated = (
                np.repeat(column, features.shape[1]) for column in state_probs.T
            )
            return np.column_stack(
                [np.bincount(feature_ids, p, n_features) for p in repeated]
            )

        def unpack(params: np.ndarray) -> TreeModel:
            return cls(*np.split(params.reshape(-1, n_states), [n_features]))

        one_hot = np.eye(n_states)[states]
        edge_counts = one_hot[forest.parents[is_child]].T @ one_hot[is_child]
        observed = np.vstack([sum_by_feature(one_hot), edge_counts]).ravel()

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            beliefs = unpack(params).infer(forest, features)
            expected = np.vstack(
                [sum_by_feature(beliefs.marginals), beliefs.edge_counts]
            ).ravel()
            loss = (
                beliefs.log_partition
                - observed @ params
                + l2_penalty * params @ params / 2
            )
            return loss, expected - observed + l2_penalty * params

        return unpack(minimise(objective, len(observed), tolerance=2e-2))


def _shifted_exp(log_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's maximum and `exp(row - maximum)`, which avoids overflow."""
    row_max = log_values.max(axis=1, keepdims=True)
    return row_max, np.exp(log_values - row_max)
