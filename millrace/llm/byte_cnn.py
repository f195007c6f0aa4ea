"""A small convolutional network over fixed-length byte windows, implemented in NumPy.

Filters of several widths are convolved over a window's one-hot encoded bytes, followed by global max pooling, ReLU
and a softmax layer that outputs class probabilities (Kim, "Convolutional neural networks for sentence
classification", 2014). Because the input is one-hot, each convolution is computed as a sum of table lookups.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

BLANK = ord(" ")

_INFERENCE_BATCH_SIZE = 512
_TRAIN_BATCH_SIZE = 64
_LEARNING_RATE = 0.03
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.99
_TRUNCATION_RATE = 0.5
_MIN_WINDOW_BYTES = 12


@dataclass
class ByteCnn:
    """Model parameters: ``filters[tap, byte, filter]``, with narrower filters zero-padded at the end, and the softmax layer."""

    filters: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per byte window."""
        pooled = np.zeros((len(windows), self.filters.shape[2]), np.float32)
        n_positions = windows.shape[1] - len(self.filters) + 1
        for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
            bytes_by_position = windows[start : start + _INFERENCE_BATCH_SIZE].T.astype(
                np.intp, order="C"
            )
            byte_pairs = bytes_by_position[:-1] << 8 | bytes_by_position[1:]
            batch_pooled = pooled[start : start + _INFERENCE_BATCH_SIZE]
            for position in range(n_positions):
                activation = self._pair_tables[0].take(byte_pairs[position], axis=0)
                for pair_idx, table in enumerate(self._pair_tables[1:], 1):
                    activation += table.take(
                        byte_pairs[position + 2 * pair_idx], axis=0
                    )
                np.maximum(batch_pooled, activation, out=batch_pooled)
        return _softmax(pooled.astype(np.float64) @ self.weights + self.bias)

    @cached_property
    def _pair_tables(self) -> list[np.ndarray]:
        """Lookup tables of the summed weights of two adjacent taps for every byte pair, halving the lookups needed."""
        tap_pairs = zip(self.filters[::2], self.filters[1::2], strict=True)
        return [
            (first[:, None] + second[None]).reshape(256 * 256, -1)
            for first, second in tap_pairs
        ]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss with respect to ``filters``, ``weights`` and ``bias``."""
        n_taps, _, n_filters = self.filters.shape
        n_positions = windows.shape[1] - n_taps + 1
        activations = sum(
            self.filters[tap].take(windows[:, tap : tap + n_positions], axis=0)
            for tap in range(n_taps)
        )
        max_positions = activations.argmax(axis=1)
        pooled = np.maximum(
            np.take_along_axis(activations, max_positions[:, None], axis=1)[:, 0], 0
        )
        grad_logits = (
            _softmax(pooled @ self.weights + self.bias) - np.eye(len(self.bias))[labels]
        ) / len(labels)
        grad_maxima = (grad_logits @ self.weights.T) * (pooled > 0)
        grad_filters = np.zeros(self.filters.shape)
        for tap in range(n_taps):
            np.add.at(
                grad_filters[tap],
                (
                    np.take_along_axis(windows, max_positions + tap, axis=1),
                    np.arange(n_filters),
                ),
                grad_maxima,
            )
        return [grad_filters, pooled.T @ grad_logits, grad_logits.sum(axis=0)]


def train_cnn(
    windows: np.ndarray,
    labels: np.ndarray,
    widths: Sequence[int],
    filters_per_width: int,
    steps: int,
    seed: int = 0,
) -> ByteCnn:
    """Train a model with Adam, sampling the classes ``0 .. labels.max()`` with equal probability in each batch.

    Half of the windows are randomly truncated and padded with spaces, so the model also learns to classify short texts.
    """
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels)
    filter_widths = np.repeat(widths, filters_per_width)
    n_taps = max(widths) + max(widths) % 2
    tap_mask = (np.arange(n_taps)[:, None] < filter_widths)[:, None]
    model = ByteCnn(
        filters=(
            rng.normal(0, 0.1, (n_taps, 256, len(filter_widths))) * tap_mask
        ).astype(np.float32),
        weights=rng.normal(0, 0.1, (len(filter_widths), len(class_counts))),
        bias=np.zeros(len(class_counts)),
    )
    parameters = [model.filters, model.weights, model.bias]
    moments = [
        (np.zeros(parameter.shape), np.zeros(parameter.shape))
        for parameter in parameters
    ]
    batches = rng.choice(
        len(labels),
        (steps, _TRAIN_BATCH_SIZE),
        p=1 / (class_counts[labels] * len(class_counts)),
    )
    for step, batch_idx in enumerate(batches, 1):
        grads = model.gradients(
            _randomly_truncate(windows[batch_idx], rng), labels[batch_idx]
        )
        grads[0] *= tap_mask
        step_size = (
            _LEARNING_RATE
            * (1 - step / (steps + 1))
            * np.sqrt(1 - _SQUARE_MOMENTUM**step)
            / (1 - _MOMENTUM**step)
        )
        for parameter, grad, (first_moment, second_moment) in zip(
            parameters, grads, moments
        ):
            first_moment += (1 - _MOMENTUM) * (grad - first_moment)
            second_moment += (1 - _SQUARE_MOMENTUM) * (grad**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return model


def _randomly_truncate(windows: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    n_windows, length = windows.shape
    should_truncate = rng.random(n_windows) < _TRUNCATION_RATE
    ends = np.where(
        should_truncate, rng.integers(_MIN_WINDOW_BYTES, length // 2, n_windows), length
    )
    return np.where(np.arange(length) < ends[:, None], windows, BLANK)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
