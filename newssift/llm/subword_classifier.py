"""A linear softmax classifier over the mean embedding of a text's hashed subwords.

Implements the model from Joulin, Grave, Bojanowski and Mikolov, "Bag of tricks for efficient text classification"
(2017). Embeddings are zero-initialized, so unseen subwords lower the confidence instead of favoring any language.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newssift.llm.words import (
    ASCII_NON_LETTERS,
    TokenizedTexts,
    lengths_to_offsets,
    flatten_bytes,
    segment_sum,
)

_BUCKET_BITS = 17
# Padding index: an extra all-zero embedding row for subwords that would run past the end of their word.
_NO_SUBWORD = 1 << _BUCKET_BITS
_EMBEDDING_DIM = 16
_MAX_SUBWORD_BYTES = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_BATCH_SIZE = 16
_EPOCHS = 3
_MIN_STEPS = 300
_LEARNING_RATE = 2.0


@dataclass(frozen=True)
class SubwordClassifier:
    """A fastText-style text classifier with length-dependent calibration.

    Logits are scaled by ``sharpness * n / (n + half_trust)`` for ``n`` subwords, since short texts are weak evidence.
    """

    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_trust: float = 1.0

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, num_classes: int, seed: int = 0
    ) -> SubwordClassifier:
        """Train with mini-batch SGD on the cross-entropy loss, decaying the learning rate linearly to zero."""
        rng = np.random.default_rng(seed)
        embeddings = np.zeros((_NO_SUBWORD + 1, _EMBEDDING_DIM), np.float32)
        weights = rng.normal(0, 0.5, (_EMBEDDING_DIM, num_classes)).astype(np.float32)
        words = TokenizedTexts.split(texts, ASCII_NON_LETTERS)
        buckets, word_offsets = _hash_subwords(words.values)
        bags = [
            bag[bag != _NO_SUBWORD]
            for bag in np.split(buckets, word_offsets[words.offsets[1:-1]])
        ]

        epochs = max(_EPOCHS, -(-_MIN_STEPS * _BATCH_SIZE // len(bags)))
        order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
        for start in range(0, len(order), _BATCH_SIZE):
            batch, lr = order[start : start + _BATCH_SIZE], _LEARNING_RATE * (
                1 - start / len(order)
            )
            ids = np.concatenate([bags[i] for i in batch])
            sizes = np.array([len(bags[i]) for i in batch])
            inv_sizes = 1 / np.maximum(sizes, 1, dtype=np.float32)[:, None]
            hidden = (
                segment_sum(embeddings.take(ids, axis=0), lengths_to_offsets(sizes))
                * inv_sizes
            )
            errors = _softmax(hidden @ weights)
            errors[np.arange(len(batch)), labels[batch]] -= 1
            updates = np.repeat(errors @ weights.T * (-lr * inv_sizes), sizes, axis=0)
            np.add.at(
                embeddings.reshape(-1),
                (ids[:, None] * _EMBEDDING_DIM + np.arange(_EMBEDDING_DIM)).ravel(),
                updates.ravel(),
            )
            weights -= hidden.T @ errors * (lr / _BATCH_SIZE / _EMBEDDING_DIM)
        return cls(embeddings, weights)

    def calibrated(self, texts: pa.Array, labels: np.ndarray) -> SubwordClassifier:
        """Return a copy of the model with the logit scaling that minimizes cross-entropy on held-out texts."""
        logits, subword_counts = self._logits(texts)
        # Smooth as if one extra text had a random label; otherwise perfect accuracy would favor infinite sharpness.
        smoothing = 1 / (len(labels) + 1)
        targets = (
            np.eye(logits.shape[1])[labels] * (1 - smoothing)
            + smoothing / logits.shape[1]
        )

        def loss(model: SubwordClassifier) -> float:
            return -(
                targets * np.log(model._scaled(logits, subword_counts) + 1e-300)
            ).sum()

        grid = itertools.product(
            np.geomspace(1 / 8, 4, 21).tolist(), np.geomspace(1, 256, 9).tolist()
        )
        return min(
            (
                replace(self, sharpness=sharpness, half_trust=midpoint)
                for sharpness, midpoint in grid
            ),
            key=loss,
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return class probabilities, one row per text. Texts are not truncated."""
        return self._scaled(*self._logits(texts))

    def _scaled(self, logits: np.ndarray, subword_counts: np.ndarray) -> np.ndarray:
        return _softmax(
            logits
            * (self.sharpness * subword_counts / (subword_counts + self.half_trust))[
                :, None
            ]
        )

    def _logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the logits and subword count of each text. Each distinct word is embedded once."""
        words = TokenizedTexts.split(texts, ASCII_NON_LETTERS)
        encoded = words.values.dictionary_encode()
        buckets, word_offsets = _hash_subwords(encoded.dictionary)
        vectors = segment_sum(
            sum(self.embeddings.take(column, axis=0) for column in buckets.T),
            word_offsets,
        )
        sizes = segment_sum((buckets != _NO_SUBWORD).sum(axis=1), word_offsets)
        ids = encoded.indices.to_numpy()
        subword_counts = segment_sum(sizes[ids], words.offsets)
        hidden = (
            segment_sum(vectors.take(ids, axis=0), words.offsets)
            / np.maximum(subword_counts, 1)[:, None]
        )
        return hidden @ self.weights, subword_counts


def _hash_subwords(words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the 2- to 4-byte n-grams at each position of ``<word>``, and the word offsets."""
    data, offsets = flatten_bytes(pc.binary_join_element_wise(b"<", words, b">", b""))
    remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    packed, buckets = data.astype(np.uint32), []
    for length in range(2, _MAX_SUBWORD_BYTES + 1):
        packed = packed << 8 | np.roll(data, 1 - length)
        buckets.append(
            np.where(
                remaining >= length,
                packed * _HASH_MULTIPLIER >> (32 - _BUCKET_BITS),
                _NO_SUBWORD,
            )
        )
    return np.stack(buckets).T, offsets


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
