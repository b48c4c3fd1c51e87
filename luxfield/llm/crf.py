"""A linear-chain conditional random field (CRF) with binary labels, vectorized over concatenated sequences."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from luxfield.llm.arrays import find_runs

# Clip emission scores to this many nats: the label is effectively certain, and larger potentials could overflow.
MAX_EMISSION_SCORE = 100.0


class Posterior(NamedTuple):
    """Pairwise marginals over the previous and current label at each step, and the log partition function."""

    pairs: np.ndarray
    log_partition: float

    @property
    def of_label_one(self) -> np.ndarray:
        """The marginal probability of label 1 at each step."""
        return self.pairs[:, 1].sum(axis=0)


class LinearChainCRF(NamedTuple):
    """A CRF with emission ``weights`` for label 1 and scores ``transitions[a, b]`` for moving from label a to b."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        sequence_ids: np.ndarray,
        labels: np.ndarray,
        l2_penalty: float = 1.0,
    ) -> LinearChainCRF:
        """Fit the model by maximising the L2-regularised conditional log-likelihood of ``labels``."""
        transition_indices = np.flatnonzero(sequence_ids[1:] == sequence_ids[:-1]) + 1
        observed = np.concatenate(
            [
                labels @ features,
                np.bincount(
                    2 * labels[transition_indices - 1] + labels[transition_indices],
                    minlength=4,
                ),
            ]
        )

        def unpack(parameters: np.ndarray) -> LinearChainCRF:
            return cls(parameters[:-4], parameters[-4:].reshape(2, 2))

        def compute_loss_and_gradient(
            parameters: np.ndarray,
        ) -> tuple[float, np.ndarray]:
            posterior = unpack(parameters).posterior(features, sequence_ids)
            expected_transitions = (
                posterior.pairs[:, :, transition_indices].sum(axis=2).ravel()
            )
            expected = np.concatenate(
                [posterior.of_label_one @ features, expected_transitions]
            )
            loss = (
                posterior.log_partition
                - parameters @ observed
                + l2_penalty * parameters @ parameters / 2
            )
            return loss, expected - observed + l2_penalty * parameters

        return unpack(minimize(compute_loss_and_gradient, np.zeros(len(observed))))

    def posterior(self, features: np.ndarray, sequence_ids: np.ndarray) -> Posterior:
        """Run forward-backward over ``features``. Consecutive rows with equal ``sequence_ids`` form one sequence."""
        starts, lengths = find_runs(sequence_ids)
        emissions = np.clip(
            features @ self.weights, -MAX_EMISSION_SCORE, MAX_EMISSION_SCORE
        )
        potentials = np.repeat(
            np.exp(self.transitions)[:, :, None], len(sequence_ids), axis=2
        )
        # The first step of a sequence ignores the previous label, which keeps sequences independent.
        potentials[:, :, starts] = 1.0
        potentials[:, 1] *= np.exp(emissions)
        forward = _compute_messages(potentials, lengths.max(initial=0))
        backward = _compute_messages(
            potentials.transpose(1, 0, 2)[:, :, ::-1], lengths.max(initial=0)
        )[:, ::-1]
        forward_scores = forward[:, None] * potentials
        pair_scores = forward_scores * backward[None]
        return Posterior(
            pair_scores / pair_scores.sum(axis=(0, 1)),
            np.log(forward_scores.sum(axis=(0, 1))).sum(),
        )


def _compute_messages(potentials: np.ndarray, max_length: int) -> np.ndarray:
    """Compute each step's normalised incoming message. A prefix scan over 2x2 matrices avoids a per-step loop."""
    products = potentials / potentials.sum(axis=(0, 1))
    stride = 1
    while stride < max_length:
        left = products[:, :, :-stride]
        right = products[:, :, stride:]
        combined = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        products[:, :, stride:] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    return np.hstack([np.full((2, 1), 0.5), products.sum(axis=0)])[:, :-1]


def minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iterations: int = 80,
) -> np.ndarray:
    """Minimise a convex function with L-BFGS, starting from ``x``. ``loss_fn`` returns the loss and its gradient."""
    loss, gradient = loss_fn(x)
    history = deque(maxlen=20)
    for _ in range(max_iterations):
        if np.abs(gradient).max() < 1e-4:
            break
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        step, grad_delta = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction = (
                direction
                + (alpha - grad_delta @ direction / (step @ grad_delta)) * step
            )

        while (trial := loss_fn(x + direction))[0] > loss + 1e-4 * gradient @ direction:
            direction = direction / 2
        if trial[0] >= loss:
            break
        history.append((direction, trial[1] - gradient))
        x, (loss, gradient) = x + direction, trial
    return x
