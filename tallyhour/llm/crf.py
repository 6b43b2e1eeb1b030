"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001).

Each item has named features, whose weights sum to its emission score for label 1. Each transition between
adjacent items has one of two types, each with its own scores for the four label pairs. Chains are
concatenated and processed as a batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class ChainBatch(NamedTuple):
    """A batch of chains: their ``lengths``, and in ``kinds`` the type (0 or 1) of the transition into each item."""

    lengths: np.ndarray
    kinds: np.ndarray

    def steps(self) -> Iterator[np.ndarray]:
        """Yield the indices of the second item of every chain, then the third, and so on."""
        ends = np.cumsum(self.lengths)
        indices = ends - self.lengths + 1
        while (active := indices < ends).any():
            indices, ends = indices[active], ends[active]
            yield indices
            indices = indices + 1


def viterbi_decode(
    scores: np.ndarray, transitions: np.ndarray, chains: ChainBatch
) -> np.ndarray:
    """Return the most likely label sequence for every chain, breaking ties in favour of label 0."""
    best_scores = np.outer(scores, [0.0, 1.0])
    backpointers = np.zeros(best_scores.shape, np.int8)
    steps = list(chains.steps())
    for indices in steps:
        path_scores = (
            best_scores[indices - 1, :, None] + transitions[chains.kinds[indices]]
        )
        backpointers[indices] = path_scores.argmax(axis=1)
        best_scores[indices] += path_scores.max(axis=1)
    labels = best_scores.argmax(axis=1)
    for indices in reversed(steps):
        labels[indices - 1] = backpointers[indices, labels[indices]]
    return labels


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, chains: ChainBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's marginal probability of label 1, and the expected count of each transition."""
    likelihood = np.exp(np.outer(scores, [0.0, 1.0]) - np.logaddexp(0, scores)[:, None])
    belief = likelihood.copy()
    factors = np.exp(transitions)
    steps = []
    for indices in chains.steps():
        path_weights = belief[indices - 1, :, None] * factors[chains.kinds[indices]]
        forward_message = path_weights.sum(axis=1)
        joint = forward_message * likelihood[indices]
        belief[indices] = joint / joint.sum(axis=1, keepdims=True)
        steps.append((indices, path_weights / forward_message[:, None, :]))
    expected_counts = np.zeros(transitions.shape)
    for indices, previous_given_label in reversed(steps):
        pair_marginals = previous_given_label * belief[indices, None, :]
        belief[indices - 1] = pair_marginals.sum(axis=2)
        expected_counts += [
            pair_marginals[chains.kinds[indices] == kind].sum(axis=0)
            for kind in range(2)
        ]
    return belief[:, 1], expected_counts


@dataclass(frozen=True)
class LinearChainCRF:
    """Feature ``weights``, and ``transitions`` scores indexed by transition type, previous label and label."""

    weights: dict[str, float]
    transitions: np.ndarray

    def score(self, features: Iterable[str]) -> float:
        """Return an item's emission score for label 1. Unknown features are ignored."""
        return sum(filter(None, map(self.weights.get, features)))


def fit_crf(
    features: pa.ListArray,
    labels: np.ndarray,
    chains: ChainBatch,
    l2_penalty: float = 1.0,
    n_steps: int = 100,
) -> LinearChainCRF:
    """Fit a CRF by maximising the log-likelihood minus ``l2_penalty`` times half the sum of squared weights.

    Uses Rprop (Riedmiller and Braun, 1993): each weight's step size grows while its gradient keeps
    its sign, so rare and common features converge equally well without a learning rate.
    """
    encoded_features = features.flatten().dictionary_encode()
    feature_ids = encoded_features.indices.to_numpy()
    item_indices = features.value_parent_indices().to_numpy()
    observed = np.zeros((2, 2, 2))
    for indices in chains.steps():
        np.add.at(
            observed, (chains.kinds[indices], labels[indices - 1], labels[indices]), 1
        )

    parameters = np.zeros(len(encoded_features.dictionary) + observed.size)
    weights = parameters[: -observed.size]
    transitions = parameters[-observed.size :].reshape(observed.shape)
    step_size = np.full(len(parameters), 0.05)
    direction = np.zeros(len(parameters))
    for _ in range(n_steps):
        marginals, expected = forward_backward(
            np.bincount(item_indices, weights[feature_ids], len(labels)),
            transitions,
            chains,
        )
        feature_grad = np.bincount(
            feature_ids, (labels - marginals)[item_indices], len(weights)
        )
        grad_sign = np.sign(
            np.concatenate([feature_grad, (observed - expected).ravel()])
            - l2_penalty * parameters
        )
        sign_flipped = grad_sign * direction < 0
        step_size = np.minimum(
            step_size
            * np.select([sign_flipped, grad_sign * direction > 0], [0.5, 1.2], 1.0),
            0.5,
        )
        direction = np.where(sign_flipped, 0, grad_sign)
        parameters += direction * step_size
    return LinearChainCRF(
        dict(zip(encoded_features.dictionary.to_pylist(), weights.tolist())),
        transitions,
    )
