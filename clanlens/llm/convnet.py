"""A small byte-level convolutional text classifier, implemented in NumPy.

Each text is split into overlapping chunks. Each chunk passes through a 1D convolution, global max
pooling and a hidden layer. The hidden activations are averaged across chunks to produce one
probability per text.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from clanlens.llm.arrays import lengths_to_offsets

NUM_FILTERS = 32
FILTER_BYTES = 5
HIDDEN_SIZE = 32
CHUNK_BYTES = 192
# Chunks overlap by the filter width minus one, so every convolution window fits within a chunk.
_STRIDE = CHUNK_BYTES - FILTER_BYTES + 1
_CHUNKS_PER_BATCH = 16
# UTF-8 never uses this byte, so it can pad a text that is shorter than a chunk.
_PAD_BYTE = b"\xff"

# To reduce overfitting, each step samples a few chunks per text and adds noise after max pooling.
_BATCH_TEXTS = 64
_CHUNKS_PER_STEP = 2
_NOISE = 1.5
_LEARNING_RATE = 0.03


def chunks_of(text: bytes) -> np.ndarray:
    """Split a text into overlapping chunks, one per row, with the last aligned to its end."""
    data = np.frombuffer(text.ljust(CHUNK_BYTES, _PAD_BYTE), np.uint8)
    last_start = len(data) - CHUNK_BYTES
    windows = np.ndarray((last_start + 1, CHUNK_BYTES), np.uint8, data, strides=(1, 1))
    return windows[[*range(0, last_start, _STRIDE), last_start]]


class ByteConvNet(NamedTuple):
    """Model weights. ``filters[k, b]`` holds each filter's weight for byte ``b`` at offset ``k``."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, rng: np.random.Generator, probability: float = 0.5
    ) -> "ByteConvNet":
        """Initialize a model with random filters that predicts ``probability`` for every text."""
        # Use a negative mean for the filters so that the max-pooled activations start near zero.
        weights = (
            rng.normal(-0.55, 0.5, (FILTER_BYTES, 256, NUM_FILTERS)),
            rng.normal(0, NUM_FILTERS**-0.5, (NUM_FILTERS, HIDDEN_SIZE)),
            np.zeros(HIDDEN_SIZE),
            np.zeros(HIDDEN_SIZE),
            np.log([probability / (1 - probability)]),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Predict the probability of label 1 for each text, using all of its chunks."""
        chunked_texts = [chunks_of(text) for text in texts]
        chunks = np.concatenate(chunked_texts)
        pooled = [
            self._responses(chunks[start : start + _CHUNKS_PER_BATCH]).max(axis=0)
            for start in range(0, len(chunks), _CHUNKS_PER_BATCH)
        ]
        chunk_counts = np.array([len(text_chunks) for text_chunks in chunked_texts])
        return self._combine(np.concatenate(pooled).astype(np.float64), chunk_counts)[
            -1
        ]

    def gradient(
        self,
        chunked_texts: Sequence[np.ndarray],
        labels: np.ndarray,
        noise: np.ndarray | float = 0.0,
    ) -> "ByteConvNet":
        """Compute the gradient of the mean log loss, adding ``noise`` after max pooling."""
        chunks = np.concatenate(chunked_texts)
        chunk_counts = np.array([len(text_chunks) for text_chunks in chunked_texts])
        pooled_batches = [
            self._peaks(chunks[start : start + _CHUNKS_PER_BATCH])
            for start in range(0, len(chunks), _CHUNKS_PER_BATCH)
        ]
        pooled, max_positions = map(np.concatenate, zip(*pooled_batches))
        pooled = pooled + noise
        activations, mean_activations, probability = self._combine(pooled, chunk_counts)

        d_logit = (probability - labels) / len(labels)
        d_preactivations = (
            np.repeat(d_logit / chunk_counts, chunk_counts)[:, None]
            * self.output
            * (1 - activations**2)
        )
        d_pooled = d_preactivations @ self.hidden.T
        # Max pooling propagates the gradient only to the bytes in the argmax window.
        d_filters = np.zeros(self.filters.shape)
        for offset, d_filter_slice in enumerate(d_filters):
            input_bytes = np.take_along_axis(chunks, max_positions + offset, axis=1)
            np.add.at(d_filter_slice, (input_bytes, np.arange(NUM_FILTERS)), d_pooled)
        d_output_bias = d_logit.sum(keepdims=True)
        return ByteConvNet(
            d_filters,
            pooled.T @ d_preactivations,
            d_preactivations.sum(axis=0),
            d_logit @ mean_activations,
            d_output_bias,
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Compute the convolution output, with shape (positions, chunks, filters)."""
        byte_indices = chunks.T.astype(np.intp, order="C")
        feature_maps = self.filters[0].take(byte_indices[:_STRIDE], axis=0)
        for offset in range(1, FILTER_BYTES):
            feature_maps += self.filters[offset].take(
                byte_indices[offset : offset + _STRIDE], axis=0
            )
        return feature_maps

    def _peaks(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        feature_maps = self._responses(chunks)
        return feature_maps.max(axis=0), feature_maps.argmax(axis=0)

    def _combine(
        self, pooled: np.ndarray, chunk_counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the hidden activations per chunk, their mean per text, and the probabilities."""
        activations = np.tanh(pooled @ self.hidden + self.hidden_bias)
        mean_activations = (
            np.add.reduceat(activations, lengths_to_offsets(chunk_counts)[:-1])
            / chunk_counts[:, None]
        )
        logit = mean_activations @ self.output + self.output_bias
        return activations, mean_activations, 0.5 + 0.5 * np.tanh(logit / 2)


def train(
    chunked_texts: Sequence[np.ndarray], labels: np.ndarray, steps: int, seed: int
) -> ByteConvNet:
    """Train the network with Adam on class-balanced mini-batches."""
    rng = np.random.default_rng(seed)
    model = ByteConvNet.untrained(rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = np.concatenate(
            [rng.choice(indices, _BATCH_TEXTS // 2) for indices in class_indices]
        )
        sampled_chunks = [
            rng.permutation(chunked_texts[i])[:_CHUNKS_PER_STEP] for i in batch_indices
        ]
        noise = rng.normal(0, _NOISE, (sum(map(len, sampled_chunks)), NUM_FILTERS))
        grads = model.gradient(sampled_chunks, labels[batch_indices], noise)
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
        for weights, grad, first_moment, second_moment in zip(
            model, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
            weights -= learning_rate * first_moment / (1 - 0.9**step) / denominator
    return model
