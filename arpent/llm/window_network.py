"""A small neural network that predicts a masked token from its left and right context.

The context embeddings pass through one hidden layer. The output is a hierarchical softmax: a token
id is encoded as ``LEVELS`` digits in base ``BRANCHES``, and each digit selects a branch whose prior
comes from the corpus counts. This gives a normalised distribution over all tokens with only 64
outputs, and an untrained network is exactly the unigram model.
"""

from __future__ import annotations

import math

import numpy as np

CONTEXT_RADIUS = 2
LEVELS, BRANCHES = 4, 16
N_TOKENS = BRANCHES**LEVELS
EMBEDDING_SIZE, HIDDEN_SIZE = 16, 32

# Each token has its own context embedding, and out-of-vocabulary words are hashed into extra
# buckets. The last embedding is reserved for padding.
_RARE_EMBEDDINGS = 2**16
_PADDING_ID = N_TOKENS + _RARE_EMBEDDINGS
_LAYER_SHAPES = (
    (_PADDING_ID + 1, EMBEDDING_SIZE),
    (2 * CONTEXT_RADIUS * EMBEDDING_SIZE, HIDDEN_SIZE),
    (HIDDEN_SIZE, LEVELS * BRANCHES),
)
N_WEIGHTS = sum(map(math.prod, _LAYER_SHAPES))

_CONTEXT_OFFSETS = np.array([*range(-CONTEXT_RADIUS, 0), *range(1, CONTEXT_RADIUS + 1)])
_LEVEL_SIZES = BRANCHES ** np.arange(LEVELS)
_LAYER_ROWS = np.arange(_PADDING_ID + 1, N_WEIGHTS // EMBEDDING_SIZE)


def initial_weights(seed: int) -> np.ndarray:
    """Return a flat vector of random embedding and hidden weights and zeroed output weights."""
    rng = np.random.default_rng(seed)
    scales = 0.1, _LAYER_SHAPES[1][0] ** -0.5, 0
    layers = [
        rng.normal(0, scale, math.prod(shape))
        for scale, shape in zip(scales, _LAYER_SHAPES)
    ]
    return np.concatenate(layers).astype(np.float32)


def weight_rows(vector: np.ndarray) -> np.ndarray:
    """Return a 2D view of the weights: one row per embedding, followed by the two dense layers."""
    return vector.reshape(-1, EMBEDDING_SIZE)


def embedding_ids(tokens: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Map tokens to embedding ids, using a hash bucket for out-of-vocabulary words (token 0)."""
    return np.where(tokens == 0, N_TOKENS + hashes % _RARE_EMBEDDINGS, tokens)


class ContextWindows:
    """Context windows for the tokens in a batch of texts, padded at text boundaries."""

    def __init__(self, input_ids: np.ndarray, text_ids: np.ndarray) -> None:
        self._places = np.arange(len(input_ids)) + CONTEXT_RADIUS * (text_ids + 1)
        self._padded = np.full(
            self._places.max(initial=0) + CONTEXT_RADIUS + 1, _PADDING_ID
        )
        self._padded[self._places] = input_ids

    def __getitem__(self, positions: np.ndarray | slice) -> np.ndarray:
        return self._padded.take(self._places[positions, None] + _CONTEXT_OFFSETS)


class WindowNetwork:
    """Masked-token model backed by a flat weight vector, which :meth:`train` updates in place."""

    def __init__(self, weights: np.ndarray, token_counts: np.ndarray) -> None:
        self.weights = weights
        self._embeddings, self._hidden, self._output = _split_layers(weights)
        self._squared_gradients = np.full_like(weights, 1e-2)

        # One row per tree node, in level order, with the total token count under each branch.
        by_level = [
            token_counts.reshape(-1, BRANCHES, size).sum(axis=0).T
            for size in _LEVEL_SIZES
        ]
        counts = np.concatenate(by_level)
        self._priors = (counts / counts.sum(axis=1, keepdims=True).clip(1)).astype(
            np.float32
        )
        tokens = np.arange(N_TOKENS)[:, None]
        self._nodes = tokens % _LEVEL_SIZES + np.cumsum(_LEVEL_SIZES) - _LEVEL_SIZES
        self._digits = (tokens // _LEVEL_SIZES % BRANCHES).astype(np.uint8)

    def log_probabilities(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each token given its context."""
        _, _, scores, totals, target_idx = self._forward(contexts, tokens)
        return np.log(scores.take(target_idx) / totals).reshape(-1, LEVELS) @ np.ones(
            LEVELS
        )

    def gradient(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed negative log-likelihood, shaped like the weights."""
        rows, grads = self._row_gradients(contexts, tokens)
        gradient = np.zeros_like(self.weights)
        weight_rows(gradient)[rows] = grads
        return gradient

    def train(
        self, contexts: np.ndarray, tokens: np.ndarray, learning_rate: float
    ) -> None:
        """Take one AdaGrad step on a batch of masked tokens."""
        rows, grads = self._row_gradients(contexts, tokens)
        sum_squares = (
            weight_rows(self._squared_gradients).take(rows, axis=0) + grads * grads
        )
        weight_rows(self._squared_gradients)[rows] = sum_squares
        weight_rows(self.weights)[rows] -= learning_rate * grads / np.sqrt(sum_squares)

    def _row_gradients(
        self, contexts: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return a batch's sparse gradient as weight row indices and their gradients."""
        inputs, hidden, scores, totals, target_idx = self._forward(contexts, tokens)
        d_output = (scores / totals[:, None]).reshape(len(tokens), -1)
        d_output.ravel()[target_idx] -= 1
        d_hidden = (d_output @ self._output.T) * (1 - hidden * hidden)

        unique_ids, inverse = np.unique(contexts.ravel(), return_inverse=True)
        d_embeddings = np.zeros(len(unique_ids) * EMBEDDING_SIZE, self.weights.dtype)
        flat_idx = inverse[:, None] * EMBEDDING_SIZE + np.arange(EMBEDDING_SIZE)
        np.add.at(d_embeddings, flat_idx.ravel(), (d_hidden @ self._hidden.T).ravel())
        grads = np.concatenate(
            [d_embeddings, inputs.T @ d_hidden, hidden.T @ d_output], None
        )
        return np.append(unique_ids, _LAYER_ROWS), weight_rows(grads)

    def _forward(
        self, contexts: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        inputs = self._embeddings.take(contexts, axis=0).reshape(len(tokens), -1)
        hidden = np.tanh(inputs @ self._hidden)
        scores = (hidden @ self._output).reshape(-1, BRANCHES)
        np.exp(scores.clip(-30, 30, out=scores), out=scores)
        scores *= self._priors.take(self._nodes.take(tokens, axis=0).ravel(), axis=0)
        target_idx = (
            np.arange(0, scores.size, BRANCHES)
            + self._digits.take(tokens, axis=0).ravel()
        )
        return (
            inputs,
            hidden,
            scores,
            scores @ np.ones(BRANCHES, scores.dtype),
            target_idx,
        )


def _split_layers(vector: np.ndarray) -> list[np.ndarray]:
    ends = np.cumsum([math.prod(shape) for shape in _LAYER_SHAPES])
    return [
        part.reshape(shape)
        for part, shape in zip(np.split(vector, ends[:-1]), _LAYER_SHAPES)
    ]
