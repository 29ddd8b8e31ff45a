"""A small convolutional network that classifies fixed-length windows of bytes.

The network applies convolutions with several kernel widths, global max pooling and a softmax
output layer (Kim, "Convolutional neural networks for sentence classification", 2014). The input is
one-hot encoded, so each convolution reduces to a sum of embedding lookups.
"""

from typing import NamedTuple

import numpy as np

from coldledger.llm.arrays import Texts, concat_ranges

WINDOW_SIZE = 64
KERNEL_WIDTHS = (2, 3, 5)

# Overlap windows so that the widest kernel is applied at every position of a text.
_STRIDE = WINDOW_SIZE - max(KERNEL_WIDTHS) + 1
_PADDING_ID = 256
_INFERENCE_BATCH_SIZE = 64
_TRAINING_BATCH_SIZE = 192
_LEARNING_RATE = 0.02


class ByteNetwork(NamedTuple):
    """A byte-level CNN with one (offset, byte, filter) kernel per width and an output layer."""

    filters: list[np.ndarray]
    weights: np.ndarray
    biases: np.ndarray

    def classify(self, texts: Texts) -> np.ndarray:
        """Return each text's class probabilities, averaged over windows covering the whole text."""
        lengths = np.diff(texts.offsets)
        last_start = np.maximum(lengths - WINDOW_SIZE, 0)
        window_counts = -(-last_start // _STRIDE) + 1
        text_idx = np.repeat(np.arange(len(window_counts)), window_counts)
        starts = texts.offsets[text_idx] + np.minimum(
            _STRIDE * concat_ranges(0, window_counts), last_start[text_idx]
        )
        symbols = _to_padded_symbols(texts)

        prob_sums = np.zeros((len(window_counts), len(self.biases)))
        for batch_start in range(0, len(starts), _INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            windows = _extract_windows(symbols, starts[batch], lengths[text_idx[batch]])
            pooled = np.hstack(
                [_convolve(kernel, windows).max(axis=0) for kernel in self.filters]
            )
            np.add.at(prob_sums, text_idx[batch], self._softmax(pooled))
        return prob_sums / prob_sums.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean cross-entropy loss, in the order of :meth:`parameters`."""
        feature_maps = [_convolve(kernel, windows) for kernel in self.filters]
        pooled = np.hstack([feature_map.max(axis=0) for feature_map in feature_maps])
        logits_grad = self._softmax(pooled)
        logits_grad[np.arange(len(labels)), labels] -= 1
        logits_grad /= len(labels)

        kernel_grads = []
        pooled_grads = np.hsplit(
            logits_grad @ self.weights.T * (pooled > 0), len(self.filters)
        )
        for kernel, feature_map, pooled_grad in zip(
            self.filters, feature_maps, pooled_grads
        ):
            kernel_grad = np.zeros_like(kernel)
            max_positions = feature_map.argmax(axis=0)
            for offset in range(len(kernel)):
                symbols = np.take_along_axis(windows.T, max_positions + offset, axis=1)
                np.add.at(
                    kernel_grad[offset],
                    (symbols, np.arange(kernel.shape[2])),
                    pooled_grad,
                )
            kernel_grads.append(kernel_grad)
        return [
            *kernel_grads,
            np.maximum(pooled, 0).T @ logits_grad,
            logits_grad.sum(axis=0),
        ]

    def parameters(self) -> list[np.ndarray]:
        return [*self.filters, self.weights, self.biases]

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.maximum(pooled, 0) @ self.weights + self.biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_network(
    texts: Texts, labels: np.ndarray, filters_per_width: int, num_steps: int, seed: int
) -> ByteNetwork:
    """Train the network with Adam on random windows, using class-balanced sampling.

    A quarter of the windows are truncated so that the network also learns to classify short texts.
    """
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels)

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.1, shape).astype(np.float32)

    network = ByteNetwork(
        [
            init_weights(width, _PADDING_ID + 1, filters_per_width)
            for width in KERNEL_WIDTHS
        ],
        init_weights(len(KERNEL_WIDTHS) * filters_per_width, len(class_counts)),
        init_weights(len(class_counts)),
    )
    moments = [
        (np.zeros_like(param), np.zeros_like(param)) for param in network.parameters()
    ]
    symbols = _to_padded_symbols(texts)
    lengths = np.diff(texts.offsets)
    sampling_probs = 1 / (class_counts[labels] * len(class_counts))
    for step in range(1, num_steps + 1):
        text_idx = rng.choice(len(labels), _TRAINING_BATCH_SIZE, p=sampling_probs)
        is_short = rng.random(len(text_idx)) < 0.25
        max_lengths = np.where(
            is_short, rng.integers(4, WINDOW_SIZE, len(text_idx)), WINDOW_SIZE
        )
        window_lengths = np.minimum(max_lengths, lengths[text_idx])
        starts = texts.offsets[text_idx] + rng.integers(
            lengths[text_idx] - window_lengths + 1
        )
        grads = network.gradients(
            _extract_windows(symbols, starts, window_lengths), labels[text_idx]
        )

        lr = (
            _LEARNING_RATE
            * (1 - (step - 1) / num_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, (first_moment, second_moment) in zip(
            network.parameters(), grads, moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _to_padded_symbols(texts: Texts) -> np.ndarray:
    return np.concatenate([texts.data, np.full(WINDOW_SIZE, _PADDING_ID, np.uint16)])


def _extract_windows(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return symbols indexed by (position, window), padded beyond each window's length."""
    positions = np.arange(WINDOW_SIZE)[:, None]
    return np.where(
        positions < lengths, symbols.take(starts + positions), _PADDING_ID
    ).astype(np.intp)


def _convolve(kernel: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Apply a 1D convolution and return the feature map, indexed by (position, window, filter)."""
    output_length = len(windows) - len(kernel) + 1
    feature_map = kernel[0].take(windows[:output_length], axis=0)
    for offset in range(1, len(kernel)):
        feature_map += kernel[offset].take(
            windows[offset : offset + output_length], axis=0
        )
    return feature_map
