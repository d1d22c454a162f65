"""A binary linear-chain conditional random field (CRF) over hashed token features.

The score of a tag sequence is the sum of the feature weights of its positive tokens, plus a coupling weight for
each adjacent positive pair. With two tags, this single weight is as expressive as a full transition matrix.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

FEATURE_BITS = 20

_MAX_LOG_ODDS = 30
_TOLERANCE = 1e-9


def _forward_messages(
    odds: np.ndarray, coupling: float, is_first: np.ndarray
) -> np.ndarray:
    """Compute the forward messages: the factor by which preceding tokens scale each token's odds of being positive.

    The recurrence is applied to all tokens at once, then reapplied wherever its input changed, until
    convergence. Influence decays quickly along a chain, so this takes a few iterations regardless of text length.
    """
    coupling_factor = np.exp(coupling)

    def compute_messages(beliefs: np.ndarray) -> np.ndarray:
        return (1 + beliefs * coupling_factor) / (1 + beliefs)

    messages = np.where(is_first, 1, compute_messages(np.roll(odds, 1)))
    has_next = np.append(~is_first[1:], False)
    active = np.flatnonzero(has_next)
    while len(active):
        new_messages = compute_messages(odds[active] * messages[active])
        active += 1
        has_changed = (
            np.abs(new_messages - messages[active]) > _TOLERANCE * new_messages
        )
        messages[active] = new_messages
        active = active[has_changed & has_next[active]]
    return messages


@dataclass(frozen=True)
class TokenSequences:
    """Concatenated token sequences, with one row of feature indices per feature type and a sequence start mask."""

    features: np.ndarray
    is_first: np.ndarray


@dataclass
class LinearChainCRF:
    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, sequences: TokenSequences) -> tuple[np.ndarray, float]:
        """Run forward-backward to get each token's positive probability and the expected count of adjacent positive pairs."""
        log_odds = self.weights[sequences.features].sum(axis=0, dtype=float) + self.bias
        odds = np.exp(log_odds.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
        forward = odds * _forward_messages(odds, self.coupling, sequences.is_first)
        backward = _forward_messages(
            odds[::-1], self.coupling, np.roll(sequences.is_first, -1)[::-1]
        )[::-1]
        probabilities = 1 - 1 / (1 + forward * backward)
        prev_given_positive = 1 - 1 / (1 + np.roll(forward, 1) * np.exp(self.coupling))
        return probabilities, (probabilities * prev_given_positive).sum(
            where=~sequences.is_first
        )


def fit_crf(
    batches: Sequence[tuple[TokenSequences, np.ndarray]],
    steps: int,
    learning_rate: float = 0.7,
) -> LinearChainCRF:
    """Fit a CRF to sequences and their boolean tags by maximum likelihood, using AdaGrad with one batch per step."""
    num_positive = sum(tags.sum() for _, tags in batches)
    num_tokens = sum(len(tags) for _, tags in batches)
    model = LinearChainCRF(np.zeros(1 << FEATURE_BITS, np.float32), -_MAX_LOG_ODDS, 0.0)
    if not num_positive:
        return model
    model.bias = np.log(num_positive / (num_tokens - num_positive + 1))
    weight_grad_squares = np.ones(len(model.weights), np.float32)
    scalar_grad_squares = np.ones(2)
    for step in range(max(steps, len(batches))):
        sequences, tags = batches[step % len(batches)]
        probabilities, expected_pairs = model.marginals(sequences)
        errors = tags - probabilities

        active_features, inverse_indices = np.unique(
            sequences.features.ravel(), return_inverse=True
        )
        gradient = np.bincount(
            inverse_indices, np.tile(errors, len(sequences.features))
        )
        weight_grad_squares[active_features] += gradient**2
        model.weights[active_features] += (
            learning_rate * gradient / np.sqrt(weight_grad_squares[active_features])
        )

        observed_pairs = (tags & np.roll(tags, 1) & ~sequences.is_first).sum()
        gradient = np.array([errors.sum(), observed_pairs - expected_pairs])
        scalar_grad_squares += gradient**2
        model.bias, model.coupling = [
            model.bias,
            model.coupling,
        ] + learning_rate * gradient / np.sqrt(scalar_grad_squares)
    return model
