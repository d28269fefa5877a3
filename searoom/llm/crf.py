"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001), vectorised across sequences.

The tokens of all sequences are concatenated, and each token is a row of feature indices. Label 0 is the background
label, which also serves as the start and end state of every sequence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from searoom.llm.adam import Adam
from searoom.llm.arrays import sizes_to_offsets, concat_ranges

_SEQUENCES_PER_BATCH = 128


def _steps(starts: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Return the token indices of the active sequences at each time step, longest sequence first."""
    order = np.argsort(-lengths, kind="stable")
    starts, active_counts = starts[order], np.searchsorted(
        -lengths[order], -np.arange(lengths.max(initial=0))
    )
    return [starts[:count] + step for step, count in enumerate(active_counts)]


def _normalise_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class ChainCrf:
    """A linear-chain CRF with emission weights per (feature, label) and transition weights per (label, next label)."""

    weights: np.ndarray
    transitions: np.ndarray

    @staticmethod
    def fit(
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        shape: tuple[int, int],
        steps: int,
    ) -> ChainCrf:
        """Maximise the likelihood of ``labels``. ``shape`` is ``(n_features, n_labels)``."""
        model = ChainCrf(
            np.zeros(shape, np.float32), np.zeros((shape[1], shape[1]), np.float32)
        )
        optimiser = Adam(
            [model.weights, model.transitions], rate=0.2, decay=0.005, steps=steps
        )
        starts = sizes_to_offsets(lengths)[:-1]
        rng = np.random.default_rng(0)
        for _ in range(steps if len(lengths) else 0):
            batch = rng.integers(len(lengths), size=_SEQUENCES_PER_BATCH)
            tokens = concat_ranges(starts[batch], lengths[batch])
            gradients = model.gradients(
                features[tokens], labels[tokens], lengths[batch]
            )
            optimiser.step([gradient / _SEQUENCES_PER_BATCH for gradient in gradients])
        return model

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score for each token and label."""
        scores = np.zeros((len(features), len(self.transitions)), self.weights.dtype)
        for column in features.T:
            scores += self.weights.take(column, axis=0)
        return scores

    def gradients(
        self, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the negative log-likelihood gradients (expected minus observed counts) using forward-backward."""
        scores = self.scores(features).astype(float)
        emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
        transitions = np.exp(self.transitions.astype(float))
        offsets = sizes_to_offsets(lengths)
        one_hot = np.eye(len(transitions))
        first_tokens = offsets[:-1]
        last_tokens = offsets[1:] - 1
        time_steps = _steps(offsets[:-1], lengths)

        prev_alpha = np.tile(one_hot[0], (len(emissions), 1))
        beta = np.tile(transitions[:, 0], (len(emissions), 1))
        for tokens in time_steps[1:]:
            prev_alpha[tokens] = _normalise_rows(
                prev_alpha[tokens - 1] @ transitions * emissions[tokens - 1]
            )
        for tokens in time_steps[:0:-1]:
            beta[tokens - 1] = _normalise_rows(
                (emissions[tokens] * beta[tokens]) @ transitions.T
            )
        forward = prev_alpha @ transitions
        backward = (
            emissions * beta / (forward * emissions * beta).sum(axis=1, keepdims=True)
        )
        errors = forward * backward - one_hot[labels]

        prev_labels = np.roll(labels, 1)
        prev_labels[first_tokens] = 0
        grad_transitions = (
            transitions * (prev_alpha.T @ backward)
            - one_hot[prev_labels].T @ one_hot[labels]
        )
        grad_transitions[:, 0] += errors[last_tokens].sum(axis=0)
        grad_weights = [
            np.bincount(
                features.ravel(), np.repeat(error, features.shape[1]), len(self.weights)
            )
            for error in errors.T
        ]
        return [np.column_stack(grad_weights), grad_transitions]

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the most likely labels using Viterbi decoding. Ties go to the lower label.

        If the background label leads at a token by more than any transitions could offset, it must be on the best
        path. These tokens split even very long sequences into short segments, which are decoded as one batch.
        """
        scores = self.scores(features)
        transitions = self.transitions
        max_gain = (transitions - transitions[:, :1]).max(axis=0) + (
            transitions - transitions[:1]
        ).max(axis=1)
        candidate_tokens = np.flatnonzero(
            (scores + max_gain > scores[:, :1]).any(axis=1)
        )
        sequence_ids = np.searchsorted(np.cumsum(lengths), candidate_tokens, "right")
        segment_starts = np.flatnonzero(
            np.diff(candidate_tokens + sequence_ids, prepend=-2) > 1
        )
        time_steps = _steps(
            candidate_tokens[segment_starts],
            np.diff(segment_starts, append=len(candidate_tokens)),
        )

        for step, tokens in enumerate(time_steps):
            scores[tokens] += (
                (scores[tokens - 1][:, :, None] + transitions).max(axis=1)
                if step
                else transitions[0]
            )
        labels = np.zeros(len(scores), np.int64)
        next_labels = np.zeros(len(segment_starts), np.int64)
        for tokens in reversed(time_steps):
            labels[tokens] = (
                scores[tokens] + transitions.T[next_labels[: len(tokens)]]
            ).argmax(axis=1)
            next_labels[: len(tokens)] = labels[tokens]
        return labels
