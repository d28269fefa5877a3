"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, ICML 2018).

A bag has one label and a variable number of instances. Each instance is encoded, a gated attention layer weights the
encodings within each bag, and a logistic output layer scores their weighted mean. The instances of all bags are
concatenated into one array. Bags must not be empty.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from searoom.llm.adam import Adam
from searoom.llm.arrays import sizes_to_offsets, sizes_to_segment_ids, concat_ranges

ENCODING_SIZE = 32
ATTENTION_SIZE = 16

_BAGS_PER_BATCH = 64


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class _ForwardPass:
    """Per-instance activations and per-bag outputs of a forward pass."""

    encoded: np.ndarray
    content: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class AttentionNetwork:
    """Weights for the encoder, the two attention branches and their readout, and the output layer."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    readout: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @staticmethod
    def fit(
        instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray, steps: int
    ) -> AttentionNetwork:
        """Minimise cross-entropy against the bag ``labels`` in [0, 1]. With no training bags, every score is 0.5."""
        rng = np.random.default_rng(0)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        network = AttentionNetwork(
            encoder=0.3 * init_weights(instances.shape[1], ENCODING_SIZE),
            encoder_bias=np.zeros(ENCODING_SIZE),
            content=init_weights(ENCODING_SIZE, ATTENTION_SIZE),
            gate=init_weights(ENCODING_SIZE, ATTENTION_SIZE),
            readout=init_weights(ATTENTION_SIZE),
            output=np.zeros(ENCODING_SIZE),
            output_bias=np.zeros(1),
        )
        optimiser = Adam(
            list(vars(network).values()), rate=0.01, decay=0.5, steps=steps
        )
        starts = sizes_to_offsets(bag_sizes)
        for _ in range(steps if len(bag_sizes) else 0):
            batch = rng.integers(len(bag_sizes), size=_BAGS_PER_BATCH)
            optimiser.step(
                network.gradients(
                    instances[concat_ranges(starts[batch], bag_sizes[batch])],
                    bag_sizes[batch],
                    labels[batch],
                )
            )
        return network

    def forward(self, instances: np.ndarray, bag_sizes: np.ndarray) -> _ForwardPass:
        """Score the bags. The ``attention`` weights sum to 1 within each bag."""
        starts = sizes_to_offsets(bag_sizes)[:-1]
        bag_ids = sizes_to_segment_ids(bag_sizes)
        encoded = np.maximum(instances @ self.encoder + self.encoder_bias, 0)
        content = np.tanh(encoded @ self.content)
        gates = _sigmoid(encoded @ self.gate)
        attention_logits = (content * gates) @ self.readout
        weights = np.exp(
            attention_logits - np.maximum.reduceat(attention_logits, starts)[bag_ids]
        )
        attention = weights / np.add.reduceat(weights, starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        return _ForwardPass(
            encoded,
            content,
            gates,
            attention,
            pooled,
            _sigmoid(pooled @ self.output + self.output_bias),
        )

    def gradients(
        self, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in field order."""
        activations = self.forward(instances, bag_sizes)
        bag_ids = sizes_to_segment_ids(bag_sizes)
        errors = (activations.scores - labels) / len(labels)
        weighted_errors = errors[bag_ids] * activations.attention
        grad_attention_logits = weighted_errors * (
            (activations.encoded - activations.pooled[bag_ids]) @ self.output
        )
        grad_product = np.outer(grad_attention_logits, self.readout)
        grad_content = grad_product * activations.gates * (1 - activations.content**2)
        grad_gate = (
            grad_product
            * activations.content
            * activations.gates
            * (1 - activations.gates)
        )
        grad_encoded = (
            np.outer(weighted_errors, self.output)
            + grad_content @ self.content.T
            + grad_gate @ self.gate.T
        )
        grad_encoded *= activations.encoded > 0
        return [
            instances.T @ grad_encoded,
            grad_encoded.sum(axis=0),
            activations.encoded.T @ grad_content,
            activations.encoded.T @ grad_gate,
            (activations.content * activations.gates).T @ grad_attention_logits,
            activations.pooled.T @ errors,
            errors.sum(keepdims=True),
        ]
