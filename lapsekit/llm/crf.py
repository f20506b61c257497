"""A linear-chain conditional random field (CRF) using features from a context window around each token.

Tokens with the same features share a *type*, so features are looked up once per type and not once per token.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from lapsekit.llm.arrays import group_sums, lengths_to_offsets, ranges
from lapsekit.llm.viterbi import TimeMajorLayout, viterbi_decode

CONTEXT_RADIUS = 3
"""Number of context tokens on each side of the current token."""
BOUNDARY_FEATURES = ("edge",)


class TokenSequences(NamedTuple):
    """The type of every token, the number of tokens in each sequence, and the features of each type."""

    types: np.ndarray
    lengths: np.ndarray
    features: Sequence[Sequence[str]]

    def windows(self) -> list[np.ndarray]:
        """Return the token types at each context offset, padding sequences with an extra boundary type."""
        starts = lengths_to_offsets(self.lengths + CONTEXT_RADIUS) + CONTEXT_RADIUS
        positions = ranges(starts[:-1], self.lengths)
        padded = np.full(starts[-1], len(self.features))
        padded[positions] = self.types
        return [
            padded[positions + offset]
            for offset in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1)
        ]

    def known_features(
        self, feature_to_id: dict[str, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened ids of each type's known features, and the count per type."""
        ids_by_type = [
            [feature_to_id[name] for name in names if name in feature_to_id]
            for names in [*self.features, BOUNDARY_FEATURES]
        ]
        return np.array(
            [feature_id for row in ids_by_type for feature_id in row]
        ), np.array([len(row) for row in ids_by_type])


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF parameterized by ``weights[feature, window position, state]`` and ``transitions[state, next state]``."""

    numbers: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, sequences: TokenSequences) -> np.ndarray:
        """Return the emission score for each token and state."""
        feature_ids, counts = sequences.known_features(self.numbers)
        type_scores = group_sums(self.weights[feature_ids], counts)
        scores = np.zeros(
            (len(sequences.types), len(self.transitions)), self.weights.dtype
        )
        for window_position, types in enumerate(sequences.windows()):
            scores += type_scores[:, window_position].take(types, axis=0)
        return scores

    def decode(self, sequences: TokenSequences) -> np.ndarray:
        return viterbi_decode(
            self.scores(sequences), sequences.lengths, self.transitions
        )


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, layout: TimeMajorLayout
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the summed log partition function, per-token state marginals, and expected transition counts."""
    max_scores = scores.max(axis=1, keepdims=True)
    exp_transitions = np.exp(transitions)
    emissions = np.exp(scores - max_scores)[layout.order]
    norms = emissions.sum(axis=1, keepdims=True)
    forward = emissions / norms
    backward = np.ones_like(emissions)
    pairwise_sums = np.zeros_like(exp_transitions)
    for prev, curr in layout.links():
        unnormalized = forward[prev] @ exp_transitions * emissions[curr]
        norms[curr] = unnormalized.sum(axis=1, keepdims=True)
        forward[curr] = unnormalized / norms[curr]
    for prev, curr in layout.links(backwards=True):
        weighted_backward = backward[curr] * emissions[curr] / norms[curr]
        backward[prev] = weighted_backward @ exp_transitions.T
        pairwise_sums += forward[prev].T @ weighted_backward
    return (
        max_scores.sum() + np.log(norms).sum(),
        (forward * backward)[layout.places],
        pairwise_sums * exp_transitions,
    )


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_params: int,
    max_steps: int,
) -> np.ndarray:
    """Minimize a strongly convex objective with L-BFGS, starting at zero. ``objective`` returns (value, gradient)."""
    params = np.zeros(n_params)
    history = deque(maxlen=10)
    value, gradient = objective(params)
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        direction *= (
            np.dot(*history[-1]) / np.sum(history[-1][1] ** 2)
            if history
            else 1 / (1 + np.abs(gradient).max())
        )
        for step, grad_delta in history:
            direction += step * (
                alphas.pop() - grad_delta @ direction / (step @ grad_delta)
            )
        while (
            not (trial := objective(params + direction))[0]
            <= value + 1e-4 * gradient @ direction
        ):
            direction /= 2
        if value - trial[0] <= 1e-5 * value:
            return params + direction
        history.append((direction, trial[1] - gradient))
        params, (value, gradient) = params + direction, trial
    raise RuntimeError(
        f"the conditional random field has not converged after {max_steps} steps"
    )


def fit_crf(
    sequences: TokenSequences,
    states: np.ndarray,
    n_states: int,
    penalty: float = 0.2,
    max_steps: int = 1000,
) -> LinearChainCRF:
    """Fit a CRF by minimizing the negative log-likelihood of ``states`` plus the L2 term ``penalty / 2 * ||w||^2``."""
    feature_to_id = {
        name: index
        for index, name in enumerate(
            sorted(set(BOUNDARY_FEATURES).union(*sequences.features))
        )
    }
    shape = (len(feature_to_id), 2 * CONTEXT_RADIUS + 1, n_states)
    n_types = len(sequences.features) + 1
    layout = TimeMajorLayout(sequences.lengths)
    token_indices = np.arange(len(states))
    feature_ids, counts = sequences.known_features(feature_to_id)
    type_groups = [
        (np.argsort(types), np.bincount(types, minlength=n_types))
        for types in sequences.windows()
    ]
    observed_transitions = np.zeros((n_states, n_states))
    for prev, curr in layout.links():
        np.add.at(
            observed_transitions,
            (states[layout.order[prev]], states[layout.order[curr]]),
            1,
        )

    def build_model(params: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(
            feature_to_id,
            params[n_states**2 :].reshape(shape),
            params[: n_states**2].reshape(n_states, -1),
        )

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = build_model(params)
        scores = model.scores(sequences)
        log_partition, score_grads, expected_transitions = forward_backward(
            scores, model.transitions, layout
        )
        score_grads[token_indices, states] -= 1
        type_grads = np.stack(
            [
                group_sums(score_grads.take(order, axis=0), sizes)
                for order, sizes in type_groups
            ],
            axis=1,
        )
        weight_grads = np.zeros(shape)
        np.add.at(weight_grads, feature_ids, np.repeat(type_grads, counts, axis=0))
        loss = (
            log_partition
            - scores[token_indices, states].sum()
            - (observed_transitions * model.transitions).sum()
        )
        gradient = np.concatenate(
            [
                (expected_transitions - observed_transitions).ravel(),
                weight_grads.ravel(),
            ]
        )
        return loss + penalty / 2 * params @ params, gradient + penalty * params

    return build_model(
        _minimize_lbfgs(
            compute_loss_and_gradient, n_states**2 + int(np.prod(shape)), max_steps
        ).astype(np.float32)
    )
