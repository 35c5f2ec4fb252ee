"""A small numpy network that predicts a masked token from its left and right context.

The context embeddings pass through one hidden layer into a hierarchical softmax: a token is three
hexadecimal digits, each conditioned on the preceding ones. This gives exact probabilities over all
4,096 tokens at the cost of 48 exponentials.
"""

from collections.abc import Iterator

import numpy as np

from chatwarden.llm.arrays import run_ids

_DIGIT_BITS, _LEVELS = 4, 3
_BRANCHES = 2**_DIGIT_BITS
N_TOKENS = _BRANCHES**_LEVELS
# Fills context positions beyond either end of a text.
_PADDING_TOKEN = N_TOKENS
_CONTEXT_OFFSETS = np.array([-2, -1, 1, 2])
_EMBEDDING, _HIDDEN = 12, 24
_LEVEL_OFFSETS = [
    (_BRANCHES**level - 1) // (_BRANCHES - 1) for level in range(_LEVELS + 1)
]
_PARAMETER_SHAPES = (
    (N_TOKENS + 1, _EMBEDDING),
    (len(_CONTEXT_OFFSETS) * _EMBEDDING, _HIDDEN),
    (_LEVEL_OFFSETS[-1], _HIDDEN, _BRANCHES),
)
_PARAMETER_END_OFFSETS = np.cumsum([np.prod(shape) for shape in _PARAMETER_SHAPES])
N_PARAMETERS = int(_PARAMETER_END_OFFSETS[-1])
_SCORING_BATCH_SIZE = 2**15


def get_contexts(
    tokens: np.ndarray, lengths: np.ndarray, indices: np.ndarray | slice
) -> np.ndarray:
    """Return the `[token, offset]` contexts of the tokens at `indices`, given the text lengths."""
    radius = _CONTEXT_OFFSETS.max()
    positions = np.arange(len(tokens)) + radius * (run_ids(lengths) + 1)
    padded = np.full(
        len(tokens) + radius * (len(lengths) + 1), _PADDING_TOKEN, np.int16
    )
    padded[positions] = tokens
    return padded[positions[indices, None] + _CONTEXT_OFFSETS]


class WindowNetwork:
    """Masked-token network whose layer weights are views into one flat `parameters` vector."""

    def __init__(self, parameters: np.ndarray):
        self.parameters = parameters.astype(np.float32)
        parts = np.split(self.parameters, _PARAMETER_END_OFFSETS[:-1])
        self._embeddings, self._mixing, self._nodes = map(
            np.reshape, parts, _PARAMETER_SHAPES
        )

    @classmethod
    def untrained(cls, token_counts: np.ndarray, seed: int) -> "WindowNetwork":
        """Initialise a network that predicts the unigram distribution regardless of context."""
        network = cls(np.zeros(N_PARAMETERS))
        rng = np.random.default_rng(seed)
        network._embeddings[:] = rng.normal(0, 0.1, _PARAMETER_SHAPES[0])
        network._mixing[:] = rng.normal(
            0, _PARAMETER_SHAPES[1][0] ** -0.5, _PARAMETER_SHAPES[1]
        )
        for level in range(_LEVELS):
            counts = (
                (token_counts + 0.1)
                .reshape(_BRANCHES**level, _BRANCHES, -1)
                .sum(axis=2)
            )
            nodes = slice(_LEVEL_OFFSETS[level], _LEVEL_OFFSETS[level + 1])
            network._nodes[nodes, 0] = np.log(
                counts / counts.sum(axis=1, keepdims=True)
            )
        return network

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return ln P(target | context) for each target."""
        result = np.empty(len(targets), np.float32)
        for start in range(0, len(targets), _SCORING_BATCH_SIZE):
            order = start + np.argsort(
                targets[start : start + _SCORING_BATCH_SIZE], kind="stable"
            )
            _, hidden = self._hidden(contexts.take(order, axis=0))
            exp_logits, totals, target_idx = self._odds(hidden, targets[order])
            result[order] = np.log(exp_logits.take(target_idx) / totals).sum(axis=0)
        return result

    def gradient(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed negative log-likelihood, laid out like `parameters`."""
        order = np.argsort(targets, kind="stable")
        contexts = contexts.take(order, axis=0)
        targets = targets[order]
        inputs, hidden = self._hidden(contexts)
        logit_grads, totals, target_idx = self._odds(hidden, targets)
        logit_grads /= totals[:, :, None]
        logit_grads.ravel()[target_idx] -= 1
        grads = WindowNetwork(np.zeros(N_PARAMETERS, np.float32))
        hidden_grads = np.zeros_like(hidden)
        for level, node, rows in _iter_node_slices(targets):
            grads._nodes[node] = hidden[rows].T @ logit_grads[level, rows]
            hidden_grads[rows] += logit_grads[level, rows] @ self._nodes[node].T
        hidden_grads *= hidden > 0
        hidden_grads[:, 0] = 0
        grads._mixing[:] = inputs.T @ hidden_grads
        input_grads = (hidden_grads @ self._mixing.T).reshape(-1, _EMBEDDING)
        context_tokens = contexts.ravel().astype(np.intp)
        for column, values in enumerate(input_grads.T):
            grads._embeddings[:, column] = np.bincount(
                context_tokens, values, N_TOKENS + 1
            )
        return grads.parameters

    def _hidden(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = self._embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = np.maximum(inputs @ self._mixing, 0)
        # The first unit is constant, so its weights act as the output biases.
        hidden[:, 0] = 1
        return inputs, hidden

    def _odds(self, hidden: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return `[level, row, digit]` exp-logits, their sums, and flat target digit indices."""
        exp_logits = np.empty((_LEVELS, len(targets), _BRANCHES), np.float32)
        for level, node, rows in _iter_node_slices(targets):
            np.dot(hidden[rows], self._nodes[node], out=exp_logits[level, rows])
        np.exp(np.clip(exp_logits, -40, 40, out=exp_logits), out=exp_logits)
        totals = exp_logits.reshape(-1, _BRANCHES) @ np.ones(_BRANCHES, np.float32)
        digits = targets >> _DIGIT_BITS * np.arange(_LEVELS)[::-1, None] & (
            _BRANCHES - 1
        )
        target_idx = (
            np.arange(0, exp_logits.size, _BRANCHES).reshape(digits.shape) + digits
        )
        return exp_logits, totals.reshape(digits.shape), target_idx


def _iter_node_slices(targets: np.ndarray) -> Iterator[tuple[int, int, slice]]:
    """Yield the level, node and slice of sorted `targets` for each subtree that has targets."""
    for level in range(_LEVELS):
        bounds = np.arange(
            0, N_TOKENS + 1, _BRANCHES ** (_LEVELS - level), dtype=targets.dtype
        )
        offsets = np.searchsorted(targets, bounds).tolist()
        for branch in np.flatnonzero(np.diff(offsets)).tolist():
            yield level, _LEVEL_OFFSETS[level] + branch, slice(
                offsets[branch], offsets[branch + 1]
            )


class Trainer:
    """Adagrad trainer whose mini-batch size grows with the number of examples seen."""

    def __init__(self, parameters: np.ndarray, learning_rate: float = 0.1):
        self.network = WindowNetwork(parameters)
        self.n_examples = 0
        self._learning_rate = learning_rate
        self._squares = np.full(N_PARAMETERS, 0.1, np.float32)

    def learn(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        """Run one training pass over already shuffled examples."""
        start = 0
        while start < len(targets):
            batch = slice(start, start + int(np.clip(self.n_examples // 64, 128, 8192)))
            gradient = self.network.gradient(contexts[batch], targets[batch])
            self._squares += gradient * gradient
            self.network.parameters -= (
                self._learning_rate * gradient / np.sqrt(self._squares)
            )
            self.n_examples += len(targets[batch])
            start = batch.stop
