"""A small convolutional text classifier in NumPy, based on Kim (2014).

Each word vector is the sum of the hashed embeddings of the word and its prefixes, so
out-of-vocabulary forms stay close to their stem. Convolutions of several widths are followed by
max-over-time pooling and a logistic output layer.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from sunsieve.llm.arrays import (
    first_occurrence_mask,
    mix64,
    lengths_to_offsets,
    parent_indices,
    chunk_ranges,
    concat_ranges,
    hash_to_bucket,
)
from sunsieve.llm.words import ALPHANUMERIC, split_words

WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 8

_PREFIX_BYTES = (4, 5)
_PADDING = 0
_TEXTS_PER_STEP = 32
_WORDS_PER_BATCH = 1 << 17
_DENSE_RATE, _EMBEDDING_RATE = 0.05, 0.02


@dataclass(frozen=True)
class EncodedTexts:
    """Embedding indices by feature and word. Texts are right-padded so no filter spans two."""

    rows: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, cells: int) -> EncodedTexts:
        words = split_words(texts, ALPHANUMERIC, lower=True)
        hashes = [
            words.hashes(),
            *(mix64(words.heads(size) << 8 | size) for size in _PREFIX_BYTES),
        ]
        rows = (1 + hash_to_bucket(np.stack(hashes), cells - 1)).astype(np.int32)
        pad_width = max(WIDTHS) - 1
        padded = np.insert(
            rows, np.repeat(words.offsets[1:], pad_width), _PADDING, axis=1
        )
        return cls(padded, lengths_to_offsets(words.counts + pad_width))

    def take(self, indices: np.ndarray) -> EncodedTexts:
        lengths = np.diff(self.offsets)[indices]
        return EncodedTexts(
            self.rows[:, concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )


@dataclass
class TextCnn:
    """Text CNN weights. ``kernels`` holds one (width, filters, dimensions) array per width."""

    embeddings: np.ndarray
    kernels: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray
    intercept: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability for each text."""
        encoded = EncodedTexts.of(texts, len(self.embeddings))
        _, feature_maps = self._convolve(encoded)
        return self._head(
            np.maximum.reduceat(feature_maps, encoded.offsets[:-1], axis=1)
        )[1]

    def gradients(
        self, texts: EncodedTexts, labels: np.ndarray
    ) -> tuple[list, np.ndarray, np.ndarray]:
        """Compute the gradients of the summed log loss.

        Returns the gradients for :attr:`dense`, the embedding rows to update, and their gradients.
        """
        vectors, feature_maps = self._convolve(texts)
        spans = zip(texts.offsets, texts.offsets[1:])
        max_indices = np.column_stack(
            [start + feature_maps[:, start:end].argmax(1) for start, end in spans]
        )
        hidden, predicted = self._head(
            np.take_along_axis(feature_maps, max_indices, axis=1)
        )
        error = predicted - labels
        pooled_grads = np.outer(self.output, error) * (hidden > 0)

        kernel_grads = []
        word_positions = []
        vector_grads = []
        per_width = np.split(max_indices, len(WIDTHS)), np.split(
            pooled_grads, len(WIDTHS)
        )
        for kernel, max_index, pooled_grad in zip(self.kernels, *per_width):
            positions = max_index + np.arange(len(kernel))[:, None, None]
            positions = np.minimum(positions, texts.offsets[1:] - 1)
            kernel_grads.append(
                np.einsum("ft,wftd->wfd", pooled_grad, vectors[positions])
            )
            vector_grads.append(
                np.einsum("ft,wfd->wftd", pooled_grad, kernel).reshape(-1, DIMENSIONS)
            )
            word_positions.append(positions.ravel())
        dense_grads = [
            *kernel_grads,
            pooled_grads.sum(axis=1),
            hidden @ error,
            error.sum(keepdims=True),
        ]
        return (
            dense_grads,
            texts.rows[:, np.concatenate(word_positions)],
            np.concatenate(vector_grads),
        )

    @property
    def dense(self) -> list[np.ndarray]:
        """All weights except the embeddings."""
        return [*self.kernels, self.biases, self.output, self.intercept]

    def _convolve(self, texts: EncodedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the word vectors and each filter's feature map, indexed by starting word."""
        vectors = sum(self.embeddings.take(rows, axis=0) for rows in texts.rows)
        feature_maps = np.zeros((len(WIDTHS), FILTERS, len(vectors)), vectors.dtype)
        for feature_map, kernel in zip(feature_maps, self.kernels):
            for offset, weights in enumerate(kernel):
                feature_map[:, : len(vectors) - offset] += weights @ vectors[offset:].T
        feature_maps[:, :, texts.rows[0] == _PADDING] = 0
        return vectors, feature_maps.reshape(-1, len(vectors))

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.biases[:, None], 0)
        logits = (self.output @ hidden + self.intercept).astype(float)
        return hidden, np.exp(-np.logaddexp(0, -logits))


def fit(
    texts: EncodedTexts, labels: np.ndarray, cells: int, epochs: int, seed: int
) -> TextCnn:
    """Train the model with AdaGrad for the dense weights and SGD for the embeddings."""
    rng = np.random.default_rng(seed)
    model = _init_model(texts, labels, cells, rng)
    accumulators = [np.full_like(weights, 1.0) for weights in model.dense]
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for start in range(0, len(order), _TEXTS_PER_STEP):
            batch = order[start : start + _TEXTS_PER_STEP]
            dense_grads, rows, vector_grads = model.gradients(
                texts.take(batch), labels[batch]
            )
            for weights, gradient, accumulator in zip(
                model.dense, dense_grads, accumulators
            ):
                accumulator += gradient**2
                weights -= _DENSE_RATE * gradient / np.sqrt(accumulator)
            np.add.at(
                model.embeddings,
                rows,
                (-_EMBEDDING_RATE * vector_grads).astype(np.float32),
            )
            model.embeddings[_PADDING] = 0
    return model


def _init_model(
    texts: EncodedTexts, labels: np.ndarray, cells: int, rng: np.random.Generator
) -> TextCnn:
    """Initialise a model whose first embedding dimension and filter respond to predictive words.

    Max pooling backpropagates to a single position per text. With random initialisation that is
    rarely the relevant word, so the model would just memorise a small training set.
    """
    embeddings = np.zeros((cells, DIMENSIONS), np.float32)
    embeddings[:, 0] = _log_odds_lower_bound(texts, labels, cells) / len(texts.rows)
    embeddings[_PADDING] = 0
    kernels = [rng.normal(0, 0.1, (width, FILTERS, DIMENSIONS)) for width in WIDTHS]
    output = rng.normal(0, 0.1, len(WIDTHS) * FILTERS)
    kernels[0][0, 0, 0], output[0] = 1.5, 2.0
    prior = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    return TextCnn(
        embeddings,
        [kernel.astype(np.float32) for kernel in kernels],
        np.zeros(len(output), np.float32),
        output.astype(np.float32),
        np.array([prior - 2], np.float32),
    )


def _log_odds_lower_bound(
    texts: EncodedTexts, labels: np.ndarray, cells: int
) -> np.ndarray:
    """Return the Wilson lower bound on each embedding row's increase in positive-class log odds."""
    doc_freqs = np.zeros((2, cells))
    for start, end in chunk_ranges(texts.offsets, _WORDS_PER_BATCH):
        chunk = texts.take(np.arange(start, end))
        pairs = ((start + parent_indices(chunk.offsets)) * cells + chunk.rows).ravel()
        text_indices, rows = np.divmod(pairs[first_occurrence_mask(pairs)], cells)
        np.add.at(doc_freqs.ravel(), labels[text_indices] * cells + rows, 1.0)
    total = np.maximum(doc_freqs.sum(axis=0), 1)
    z = 3.0
    margin = z * np.sqrt(doc_freqs.prod(axis=0) / total + z**2 / 4)
    lower_bound = (doc_freqs[1] + z**2 / 2 - margin) / (total + z**2)
    word_counts = np.bincount(labels, np.diff(texts.offsets), 2) + 1
    return np.log(
        np.maximum(lower_bound / (1 - lower_bound) * word_counts[0] / word_counts[1], 1)
    )
