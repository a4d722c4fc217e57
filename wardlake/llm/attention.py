"""A multiple instance learning classifier with gated attention pooling.

See Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning" (2018). Labels exist only
at the bag level. The network learns each instance's encoding and its attention weight within the bag.
"""

from typing import NamedTuple

import numpy as np

from wardlake.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)

ENCODING_SIZE, ATTENTION_SIZE = 32, 16
STEPS = 800
BAGS_PER_STEP = 96
LEARNING_RATE = 0.02
WEIGHT_PENALTY = 1e-4


class Bags(NamedTuple):
    """A feature matrix with one row per instance, plus bag offsets. Bags must be non-empty."""

    features: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> "Bags":
        sizes = np.diff(self.offsets)[indices]
        return Bags(
            self.features[concat_ranges(self.offsets[indices], sizes)],
            lengths_to_offsets(sizes),
        )


class Activations(NamedTuple):
    """Forward pass outputs. The first four fields are per instance, and the last two are per bag."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


class AttentionNetwork(NamedTuple):
    """Weights for the encoder, gated attention and logistic output layers."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    relevance: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, n_features: int, rng: np.random.Generator) -> "AttentionNetwork":
        """Initialize a network with a zeroed output layer, so every bag scores 0.5."""
        return cls(
            encoder=rng.normal(0, 0.3, (n_features, ENCODING_SIZE)),
            encoder_bias=np.zeros(ENCODING_SIZE),
            content=rng.normal(0, 0.2, (ENCODING_SIZE, ATTENTION_SIZE)),
            gate=rng.normal(0, 0.2, (ENCODING_SIZE, ATTENTION_SIZE)),
            relevance=rng.normal(0, 0.2, ATTENTION_SIZE),
            output=np.zeros(ENCODING_SIZE),
            output_bias=np.zeros(1),
        )

    def forward(self, bags: Bags) -> Activations:
        bag_starts = bags.offsets[:-1]
        bag_indices = offsets_to_parent_indices(bags.offsets)
        encoded = np.maximum(bags.features @ self.encoder + self.encoder_bias, 0)
        content = np.tanh(encoded @ self.content)
        gate = _sigmoid(encoded @ self.gate)
        attention_logits = (content * gate) @ self.relevance
        exp_logits = np.exp(
            attention_logits
            - np.maximum.reduceat(attention_logits, bag_starts)[bag_indices]
        )
        attention = exp_logits / np.add.reduceat(exp_logits, bag_starts)[bag_indices]
        pooled = np.add.reduceat(encoded * attention[:, None], bag_starts)
        return Activations(
            encoded,
            content,
            gate,
            attention,
            pooled,
            _sigmoid(pooled @ self.output + self.output_bias),
        )

    def gradient(self, bags: Bags, labels: np.ndarray) -> "AttentionNetwork":
        """Compute the gradient of the mean log loss with respect to each weight."""
        activations = self.forward(bags)
        bag_indices = offsets_to_parent_indices(bags.offsets)
        error = (activations.score - labels) / len(labels)
        weighted_error = error[bag_indices] * activations.attention
        grad_attention_logits = weighted_error * (
            (activations.encoded - activations.pooled[bag_indices]) @ self.output
        )
        grad_product = np.outer(grad_attention_logits, self.relevance)
        grad_content = grad_product * activations.gate * (1 - activations.content**2)
        grad_gate = (
            grad_product
            * activations.content
            * activations.gate
            * (1 - activations.gate)
        )
        grad_encoded = (
            np.outer(weighted_error, self.output)
            + grad_content @ self.content.T
            + grad_gate @ self.gate.T
        )
        grad_encoded *= activations.encoded > 0
        return AttentionNetwork(
            encoder=bags.features.T @ grad_encoded,
            encoder_bias=grad_encoded.sum(0),
            content=activations.encoded.T @ grad_content,
            gate=activations.encoded.T @ grad_gate,
            relevance=(activations.content * activations.gate).T
            @ grad_attention_logits,
            output=activations.pooled.T @ error,
            output_bias=error.sum(keepdims=True),
        )


def fit_network(bags: Bags, labels: np.ndarray) -> AttentionNetwork:
    """Train the network with mini-batch Adam. Training is deterministic for the same bags in the same order."""
    rng = np.random.default_rng(0)
    network = AttentionNetwork.untrained(bags.features.shape[1], rng)
    if not len(labels):
        return network
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    for step in range(1, STEPS + 1):
        batch_indices = rng.integers(len(labels), size=BAGS_PER_STEP)
        step_size = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        grads = network.gradient(bags.take(batch_indices), labels[batch_indices])
        for weights, grad, (first_moment, second_moment) in zip(
            network, grads, moments
        ):
            grad += WEIGHT_PENALTY * weights
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
