"""A linear-chain conditional random field with two states (Lafferty, McCallum and Pereira 2001)."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

FEATURE_BITS = 21
MAX_LOG_ODDS = 40.0


@dataclass(frozen=True)
class Chain:
    """Concatenated token sequences. ``features`` has one row per feature template; ``first`` marks sequence starts."""

    features: np.ndarray
    first: np.ndarray


class ChainCrf:
    """Binary CRF with per-feature ``weights`` for state 1 and state-to-state log potentials in ``transitions``."""

    def __init__(self, bias: float = -6.0):
        self.bias = np.array([bias])
        self.weights = np.zeros(1 << FEATURE_BITS, np.float32)
        self.transitions = np.zeros((2, 2))

    def marginals(self, chain: Chain) -> np.ndarray:
        """Return each token's marginal probability of state 1, given its whole sequence."""
        _, forward, backward = self._messages(chain)
        return forward * backward / (1 + forward * backward)

    def fit(
        self,
        batches: Iterable[tuple[Chain, np.ndarray]],
        lr: float = 1.0,
        decay: float = 1e-3,
    ) -> ChainCrf:
        """Maximize the conditional likelihood of the labels, taking one AdaGrad step per batch."""
        accumulators = [
            np.ones_like(param) for param in (self.bias, self.weights, self.transitions)
        ]
        for chain, labels in batches:
            errors, transition_grad = self.gradients(chain, labels)
            active, inverse = np.unique(chain.features, return_inverse=True)
            weight_grad = (
                np.bincount(inverse.ravel(), np.tile(errors, len(chain.features)))
                - decay * self.weights[active]
            )
            updates = [
                (self.bias, ..., errors.sum()),
                (self.weights, active, weight_grad),
                (self.transitions, ..., transition_grad),
            ]
            for accumulator, (param, index, gradient) in zip(accumulators, updates):
                accumulator[index] += gradient**2
                param[index] += lr * gradient / np.sqrt(accumulator[index])
        return self

    def gradients(
        self, chain: Chain, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients for token scores and transitions: observed minus expected counts."""
        potentials, forward, backward = self._messages(chain)
        non_initial = np.flatnonzero(~chain.first)
        pairwise = potentials[:, :, non_initial]
        pairwise[1] *= forward[non_initial - 1]
        pairwise[:, 1] *= backward[non_initial]
        observed = np.bincount(
            2 * labels[non_initial - 1] + labels[non_initial], minlength=4
        ).reshape(2, 2)
        odds = forward * backward
        return labels - odds / (1 + odds), observed - (
            pairwise / pairwise.sum(axis=(0, 1))
        ).sum(axis=2)

    def _messages(self, chain: Chain) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's incoming transition potentials and its forward and backward odds of state 1."""
        scores = self.bias + sum(self.weights.take(row) for row in chain.features)
        potentials = np.where(chain.first, 1.0, np.exp(self.transitions)[:, :, None])
        potentials[:, 1] *= np.exp(np.clip(scores, -MAX_LOG_ODDS, MAX_LOG_ODDS))
        backward = np.ones(len(scores))
        backward[-2::-1] = _forward_odds(potentials.transpose(1, 0, 2)[:, :, :0:-1])
        return potentials, _forward_odds(potentials), backward


def _forward_odds(potentials: np.ndarray) -> np.ndarray:
    """Compute the odds of state 1 after each 2 x 2 potential matrix in a sequence, starting from even odds.

    Uses a prefix scan to avoid looping over tokens: multiply adjacent matrices, then recurse on the half-length result.
    """
    length = potentials.shape[2]
    odds = np.ones(length + 1)
    if length > 1:
        left = potentials[:, :, 0 : length - 1 : 2]
        right = potentials[:, :, 1::2]
        products = left[:, :1] * right[0] + left[:, 1:] * right[1]
        odds[2::2] = _forward_odds(products / products[0, 0])
    prev_odds = odds[0:length:2]
    even_steps = potentials[:, :, ::2]
    odds[1::2] = (even_steps[0, 1] + prev_odds * even_steps[1, 1]) / (
        even_steps[0, 0] + prev_odds * even_steps[1, 0]
    )
    return odds[1:]
