"""A hashed maximum-entropy model of the next token's slot, with a class-factored softmax.

Tokens are grouped into slots, and slots into classes. One softmax predicts the class and a second
predicts the slot within it, so each token needs 32 outputs instead of 256. In both, the logit is
the outcome's log prior plus one hashed weight per context feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from sunsieve.llm.arrays import mix64, hash_to_bucket

FAN = 16
SLOTS = FAN * FAN
# Token lags for each context feature: a bigram, a trigram and a skip bigram.
FEATURES = ((1,), (1, 2), (2,))

_TOKENS_PER_BATCH = 1 << 13
# Each weight's learning rate decays with its token count, which starts at this pseudocount.
_PRIOR_TOKENS = 60
_LEARNING_RATE = 10 / len(FEATURES)


def context_cells(tokens: np.ndarray, offsets: np.ndarray, cells: int) -> np.ndarray:
    """Hash each context feature of each token to the start of a block of ``FAN + 1`` cells."""
    tokens_by_lag, shifted = {}, tokens
    for lag in range(1, 1 + max(map(max, FEATURES))):
        shifted = tokens_by_lag[lag] = np.roll(shifted, 1)
        shifted[offsets[:-1]] = 0
    hashes = [
        mix64(sum(tokens_by_lag[lag] * (2 * lag + 1) for lag in feature) + feature_idx)
        for feature_idx, feature in enumerate(FEATURES)
    ]
    return hash_to_bucket(np.stack(hashes), cells - FAN)


@dataclass
class MaxEnt:
    """Slot priors (``shares``), ``weights`` by outcome and cell, and tokens ``seen`` per cell."""

    shares: np.ndarray
    weights: np.ndarray
    seen: np.ndarray

    @classmethod
    def untrained(cls, priors: np.ndarray, cells: int) -> MaxEnt:
        """Create a model with zero weights, which predicts the slot priors in every context."""
        token_counts = np.full(cells, _PRIOR_TOKENS, np.float64)
        return cls(priors, np.zeros((FAN, cells), np.float32), token_counts)

    def copy(self) -> MaxEnt:
        """Return a copy for training.

        Keep the explicit dtypes: ``np.add.at`` is ten times slower with an unpickled array's dtype.
        """
        return MaxEnt(
            self.shares, self.weights.astype(np.float32), self.seen.astype(np.float64)
        )

    def log_probabilities(self, contexts: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each slot given its context."""
        log_probs = np.zeros(len(slots))
        for batch_slice, _, targets, probs in self._choices(contexts, slots):
            log_probs[batch_slice] += np.log(probs[targets, np.arange(len(targets))])
        return log_probs

    def learn(self, contexts: np.ndarray, slots: np.ndarray) -> None:
        """Take a gradient step on the log-likelihood of each mini-batch of tokens."""
        for _, cells, targets, gradients in self._choices(contexts, slots):
            gradients[targets, np.arange(len(targets))] -= 1
            np.add.at(self.seen, cells.ravel(), 1.0)
            rates = (-_LEARNING_RATE / self.seen[cells]).astype(np.float32)
            for weights, gradient in zip(self.weights, gradients):
                np.add.at(weights, cells.ravel(), (rates * gradient).ravel())

    def progress_since(self, start: MaxEnt) -> np.ndarray:
        """Return an additive update: the gradients since ``start``, then a row of token counts."""
        return np.vstack(
            [(self.weights - start.weights) * self.seen, self.seen - start.seen]
        )

    def advanced(self, update: np.ndarray) -> MaxEnt:
        """Return a new model after applying the summed updates from copies of this one."""
        token_counts = self.seen + update[-1]
        return MaxEnt(
            self.shares,
            self.weights + (update[:-1] / token_counts).astype(np.float32),
            token_counts,
        )

    def _choices(self, contexts: np.ndarray, slots: np.ndarray) -> Iterator[tuple]:
        """Yield (batch slice, cells, targets, probabilities) for each mini-batch and softmax."""
        priors = self.shares.reshape(FAN, FAN)
        with np.errstate(divide="ignore"):
            class_bias = np.log(priors.sum(axis=1, keepdims=True)).astype(np.float32)
            slot_bias = np.log(priors.T).astype(np.float32, order="C")
        for start in range(0, len(slots), _TOKENS_PER_BATCH):
            batch_slice = slice(start, start + _TOKENS_PER_BATCH)
            class_ids, slots_in_class = np.divmod(slots[batch_slice], FAN)
            for cells, bias, targets in (
                (contexts[:, batch_slice] + FAN, class_bias, class_ids),
                (
                    contexts[:, batch_slice] + class_ids,
                    slot_bias.take(class_ids, axis=1),
                    slots_in_class,
                ),
            ):
                scores = self.weights.take(cells, axis=1, mode="clip").sum(axis=1)
                np.clip(scores, -20, 20, out=scores)
                np.exp(scores + bias, out=scores)
                scores /= scores.sum(axis=0)
                yield batch_slice, cells, targets, scores
