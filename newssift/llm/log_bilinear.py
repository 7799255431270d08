"""A log-bilinear model that predicts the next unit from the previous two, trained and applied within a single task.

The context embeddings are linearly projected to a predicted vector, whose dot product with a target's vector shifts
that target's log-odds relative to its unigram probability (Mnih and Teh, "A fast and simple algorithm for training
neural probabilistic language models", 2012). Units are the leaves of a three-level tree with a branching factor of 32.
Training uses noise-contrastive estimation (NCE) at each level and needs no normaliser. Scoring uses an exact
hierarchical softmax, with one matrix product per parent node: 96 terms per token instead of 32,768.
"""

from __future__ import annotations

import numpy as np

_LEVELS, _BRANCH_BITS = 3, 5
_BRANCHES = 1 << _BRANCH_BITS
UNITS = _BRANCHES**_LEVELS

_CONTEXT_SIZE = 2
_EMBEDDING_DIM = 16
_START_OF_TEXT = UNITS
# Parameters are stacked row-wise in one matrix: embeddings, the context projection, then each level's node vectors.
_PARAMETER_ROW_COUNTS = [
    UNITS + 1,
    _CONTEXT_SIZE * _EMBEDDING_DIM,
    *(_BRANCHES ** (level + 1) for level in range(_LEVELS)),
]

_BATCH_SIZE = 2048
_NOISE_SAMPLES = 4
_TOKENS_SHARING_NOISE = 16
_LEARNING_RATE = 0.1
# Above this many expected updates per batch, a row's step scales with the mean gradient rather than the sum.
_UPDATE_DAMPING_SCALE = 10
# Gradient clipping keeps embeddings and node vectors from diverging on highly repetitive text.
_MAX_GRADIENT = 1
_MAX_LOGIT = 40
_SCORING_BATCH_SIZE = 2048


def initial_parameters(seed: int = 0) -> np.ndarray:
    """Return parameters that reproduce the unigram distribution for every context."""
    parameters = np.zeros((sum(_PARAMETER_ROW_COUNTS), _EMBEDDING_DIM), np.float32)
    embeddings, context_map, *_ = _split_parameters(parameters)
    embeddings[:] = np.random.default_rng(seed).normal(0, 0.3, embeddings.shape)
    context_map[:] = np.tile(np.eye(_EMBEDDING_DIM), (_CONTEXT_SIZE, 1))
    return parameters


def build_contexts(units: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the units preceding each unit in its own text, padded with the start-of-text marker."""
    position_in_text = np.arange(len(units)) - np.repeat(offsets[:-1], np.diff(offsets))
    lags = range(1, _CONTEXT_SIZE + 1)
    return np.stack(
        [
            np.where(position_in_text >= lag, np.roll(units, lag), _START_OF_TEXT)
            for lag in lags
        ],
        axis=1,
    )


class LogBilinear:
    """A model backed by ``parameters``, which :meth:`train` updates in place. ``masses`` are the unit frequencies."""

    def __init__(self, parameters: np.ndarray, masses: np.ndarray):
        self._embeddings, self._context_map, *self._nodes = _split_parameters(
            parameters
        )
        unigram_probs = np.maximum(masses / masses.sum(), 1e-30)
        self._shares = [
            unigram_probs.reshape(len(nodes), -1).sum(axis=1) for nodes in self._nodes
        ]

    def log_lift(self, units: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Return ``ln(P(unit | context) / P(unit))`` for each unit, where ``P(unit)`` is its unigram probability."""
        order = np.argsort(units.astype(np.uint16), kind="stable")
        units = units[order]
        predicted = self._predict(self._embed(contexts.take(order, axis=0)))
        lift = np.zeros(len(units))
        for level, (vectors, node_probs) in enumerate(zip(self._nodes, self._shares)):
            nodes = _ancestors(units, level)
            bounds = np.searchsorted(nodes, np.arange(0, len(vectors) + 1, _BRANCHES))
            for parent in np.flatnonzero(np.diff(bounds)).tolist():
                children = slice(parent * _BRANCHES, (parent + 1) * _BRANCHES)
                priors = (node_probs[children] / node_probs[children].sum()).astype(
                    np.float32
                )
                for start in range(
                    bounds[parent], bounds[parent + 1], _SCORING_BATCH_SIZE
                ):
                    batch = slice(
                        start, min(start + _SCORING_BATCH_SIZE, bounds[parent + 1])
                    )
                    logits = predicted[batch] @ vectors[children].T
                    logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits)
                    target_logits = logits[
                        np.arange(len(logits)), nodes[batch] - children.start
                    ]
                    lift[batch] += target_logits - np.log(
                        np.exp(logits, out=logits) @ priors
                    )
        unsorted_lift = np.empty_like(lift)
        unsorted_lift[order] = lift
        return unsorted_lift

    def train(
        self, units: np.ndarray, contexts: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one shuffled pass of stochastic gradient ascent on the NCE objective."""
        order = rng.permutation(len(units))
        order = np.resize(order, len(order) + -len(order) % _TOKENS_SHARING_NOISE)
        uniform_samples = rng.random(
            (len(order) // _TOKENS_SHARING_NOISE, _NOISE_SAMPLES)
        )
        noise = np.minimum(
            np.searchsorted(np.cumsum(self._shares[-1]), uniform_samples), UNITS - 1
        )
        node_lrs = [
            _learning_rates(node_probs * _BATCH_SIZE) for node_probs in self._shares
        ]
        embedding_lrs = _learning_rates(
            np.bincount(contexts.ravel(), minlength=UNITS + 1)
            * min(_BATCH_SIZE / len(units), 1)
        )

        for start in range(0, len(order), _BATCH_SIZE):
            batch = order[start : start + _BATCH_SIZE]
            targets, batch_contexts = units[batch], contexts.take(batch, axis=0)
            batch_noise = noise[start // _TOKENS_SHARING_NOISE :][
                : len(batch) // _TOKENS_SHARING_NOISE
            ]
            embedded = self._embed(batch_contexts)
            predicted = self._predict(embedded)
            prediction_grad = sum(
                _nce_step(
                    vectors,
                    learning_rates,
                    predicted,
                    _ancestors(targets, level),
                    _ancestors(batch_noise, level),
                )
                for level, (vectors, learning_rates) in enumerate(
                    zip(self._nodes, node_lrs)
                )
            )
            prediction_grad.clip(-_MAX_GRADIENT, _MAX_GRADIENT, out=prediction_grad)
            prediction_grad[:, 0] = 0
            rows = batch_contexts.ravel()
            embedding_grad = (prediction_grad @ self._context_map.T).reshape(
                -1, _EMBEDDING_DIM
            )
            _scatter_add(
                self._embeddings,
                rows,
                embedding_grad * embedding_lrs.take(rows, axis=0),
            )
            self._context_map += (
                embedded.T @ prediction_grad * (_LEARNING_RATE / _BATCH_SIZE)
            )

    def _embed(self, contexts: np.ndarray) -> np.ndarray:
        return self._embeddings.take(contexts, axis=0).reshape(len(contexts), -1)

    def _predict(self, embedded: np.ndarray) -> np.ndarray:
        """Return the predicted vectors. Their first entry is fixed at 1, so each node's first entry is its bias."""
        predicted = embedded @ self._context_map
        predicted[:, 0] = 1
        return predicted


def _split_parameters(parameters: np.ndarray) -> list[np.ndarray]:
    return np.split(parameters, np.cumsum(_PARAMETER_ROW_COUNTS)[:-1])


def _ancestors(units: np.ndarray, level: int) -> np.ndarray:
    return units >> (_BRANCH_BITS * (_LEVELS - 1 - level))


def _learning_rates(updates_per_batch: np.ndarray) -> np.ndarray:
    return (_LEARNING_RATE / (1 + updates_per_batch / _UPDATE_DAMPING_SCALE)).astype(
        np.float32
    )[:, None]


def _data_probability(logits: np.ndarray) -> np.ndarray:
    """Return the posterior probability that each sample comes from the data rather than the noise distribution."""
    return 0.5 + 0.5 * np.tanh((logits - np.float32(np.log(_NOISE_SAMPLES))) / 2)


def _nce_step(
    vectors: np.ndarray,
    learning_rates: np.ndarray,
    predicted: np.ndarray,
    targets: np.ndarray,
    noise: np.ndarray,
) -> np.ndarray:
    """Update target and noise node vectors in place, and return the gradient with respect to the predictions."""
    target_vectors = vectors.take(targets, axis=0)
    noise_vectors = vectors.take(noise, axis=0)
    groups = predicted.reshape(len(noise), -1, _EMBEDDING_DIM)
    target_weights = (
        1 - _data_probability(np.einsum("ij,ij->i", predicted, target_vectors))[:, None]
    )
    noise_weights = _data_probability(groups @ noise_vectors.mT)
    _scatter_add(
        vectors,
        targets,
        predicted * (target_weights * learning_rates.take(targets, axis=0)),
    )
    _scatter_add(
        vectors,
        noise.ravel(),
        noise_weights.mT @ groups * -learning_rates.take(noise, axis=0),
    )
    return target_weights * target_vectors - (noise_weights @ noise_vectors).reshape(
        -1, _EMBEDDING_DIM
    )


def _scatter_add(matrix: np.ndarray, rows: np.ndarray, updates: np.ndarray) -> None:
    """Add updates to possibly repeated rows. NumPy is much faster on a flat array of float pairs viewed as complex."""
    flat_indices = np.arange(_EMBEDDING_DIM // 2)[:, None] + rows * (
        _EMBEDDING_DIM // 2
    )
    pairs = updates.reshape(-1, _EMBEDDING_DIM).view(np.complex64)
    np.add.at(
        matrix.view(np.complex64).reshape(-1), flat_indices.ravel(), pairs.T.ravel()
    )
