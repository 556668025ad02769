"""A small byte-level convolutional text classifier, implemented in NumPy.

Each chunk of a text is convolved and max-pooled, then embedded by a hidden layer. The output layer
maps the mean of the chunk embeddings to a single probability.
"""

from typing import NamedTuple

import numpy as np

CHUNK_BYTES = 128
# Pads texts that are shorter than a chunk.
PADDING_TOKEN = 256

_FILTER_WIDTH = 4
_NUM_FILTERS = 32
_HIDDEN_UNITS = 16
# Number of chunks convolved at once, chosen so that their activations fit in the CPU cache.
_CHUNKS_PER_BLOCK = 32

_TEXTS_PER_BATCH = 32
_SAMPLED_CHUNKS_PER_TEXT = 3
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.02
_TRUNCATION_RATE = 0.1


class Network(NamedTuple):
    """Network weights. Inputs are one-hot bytes, so a filter is one lookup table per tap."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Return the filter activations, with shape (position, chunk, filter)."""
        tokens = np.ascontiguousarray(chunks.T, np.intp)
        num_positions = CHUNK_BYTES - _FILTER_WIDTH + 1
        activations = self.filters[0].take(tokens[:num_positions], axis=0)
        for tap in range(1, _FILTER_WIDTH):
            activations += self.filters[tap].take(
                tokens[tap : tap + num_positions], axis=0
            )
        return activations

    def describe(self, chunks: np.ndarray) -> np.ndarray:
        """Return the hidden-layer embedding of each chunk."""
        blocks = np.split(
            chunks, range(_CHUNKS_PER_BLOCK, len(chunks), _CHUNKS_PER_BLOCK)
        )
        pooled = np.concatenate([self.convolve(block).max(axis=0) for block in blocks])
        # Double precision keeps an embedding effectively independent of the rest of the batch.
        return np.maximum(pooled.astype(np.float64) @ self.hidden + self.hidden_bias, 0)

    def probability(self, embeddings: np.ndarray) -> np.ndarray:
        """Return each text's probability of label 1, given its mean chunk embedding."""
        return 0.5 + 0.5 * np.tanh((embeddings @ self.output + self.output_bias) / 2)

    def gradient(self, texts: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute the gradient of the mean log loss. Texts must have equal chunk counts."""
        chunks = texts.reshape(-1, CHUNK_BYTES)
        activations = self.convolve(chunks)
        pooled = activations.max(axis=0)
        max_positions = (activations == pooled).argmax(axis=0)
        hidden = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        embeddings = hidden.reshape(*texts.shape[:2], -1).mean(axis=1)

        grad_logits = (self.probability(embeddings) - labels) / len(labels)
        grad_per_chunk = np.repeat(grad_logits / texts.shape[1], texts.shape[1])
        grad_hidden = np.outer(grad_per_chunk, self.output) * (hidden > 0)
        grad_pooled = grad_hidden @ self.hidden.T
        grad_filters = np.zeros_like(self.filters)
        for tap in range(_FILTER_WIDTH):
            tokens = np.take_along_axis(chunks, max_positions + tap, axis=1)
            np.add.at(grad_filters[tap], (tokens, np.arange(_NUM_FILTERS)), grad_pooled)
        return Network(
            grad_filters,
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            embeddings.T @ grad_logits,
            grad_logits.sum(keepdims=True),
        )


def init_network(
    rng: np.random.Generator, num_positives: float, num_negatives: float
) -> Network:
    """Initialize a network with random filters that predicts the smoothed prior of label 1."""
    weights = (
        rng.normal(0, 0.15, (_FILTER_WIDTH, PADDING_TOKEN + 1, _NUM_FILTERS)),
        rng.normal(0, _NUM_FILTERS**-0.5, (_NUM_FILTERS, _HIDDEN_UNITS)),
        np.full(_HIDDEN_UNITS, 0.1),
        np.zeros(_HIDDEN_UNITS),
        np.log([(num_positives + 1) / (num_negatives + 1)]),
    )
    network = Network(*(weight.astype(np.float32) for weight in weights))
    # Pooled activations are all positive, so center the weights to avoid dead ReLU units.
    network.hidden[:] -= network.hidden.mean(axis=0)
    return network


def train_network(
    texts: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> Network:
    """Train a network with Adam on tokens of shape (text, chunk, position).

    Each step samples a mini-batch of texts and a few chunks from each. Some texts are randomly
    truncated so that the network learns how little signal a very short text carries. Unless both
    labels are present, the untrained network from ``init_network`` is returned.
    """
    rng = np.random.default_rng(seed)
    network = init_network(rng, labels.sum(), len(labels) - labels.sum())
    if len(np.unique(labels)) < 2:
        return network
    moments = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in network]
    for step in range(1, steps + 1):
        text_indices = rng.integers(len(texts), size=(_TEXTS_PER_BATCH, 1))
        batch = texts[
            text_indices,
            rng.integers(
                texts.shape[1], size=(_TEXTS_PER_BATCH, _SAMPLED_CHUNKS_PER_TEXT)
            ),
        ]
        for row in np.flatnonzero(rng.random(_TEXTS_PER_BATCH) < _TRUNCATION_RATE):
            batch[row] = batch[row, 0]
            batch[row, :, int(CHUNK_BYTES * rng.random() ** 2) :] = PADDING_TOKEN
        learning_rate = _LEARNING_RATE * min(1.0, 2 * (1 - step / steps))
        grads = network.gradient(batch, labels[text_indices[:, 0]])
        for weight, grad, (exp_avg, exp_avg_sq) in zip(network, grads, moments):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            denom = np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-6
            weight -= learning_rate * (
                exp_avg / (1 - 0.9**step) / denom + _WEIGHT_DECAY * weight
            )
    return network
