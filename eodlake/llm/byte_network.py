"""A small convolutional network over bytes: filters of several widths, max pooling, and a softmax layer."""

from dataclasses import dataclass

import numpy as np

FILTER_WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 16
MAX_FILTER_WIDTH = max(FILTER_WIDTHS)

_BATCH_WINDOWS = 64
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.05


@dataclass(frozen=True)
class ByteNetwork:
    """A CNN over one-hot bytes, where ``kernels[tap, byte]`` holds each filter's weight for that byte at that tap.

    Taps beyond a filter's width stay zero.
    """

    kernels: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class logits per byte window. Batches are small enough to fit in the CPU cache."""
        pooled = np.empty((len(windows), self.output.shape[0]), np.float32)
        for start in range(0, len(windows), _BATCH_WINDOWS // 4):
            batch = slice(start, start + _BATCH_WINDOWS // 4)
            pooled[batch] = self._responses(windows[batch]).max(axis=0)
        return np.maximum(pooled, 0) @ self.output + self.output_bias

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the gradients of the mean cross-entropy with respect to the three parameters.

        Max pooling propagates each filter's gradient only to the position of its maximum response.
        """
        responses = self._responses(windows)
        max_positions = responses.argmax(axis=0)
        pooled = np.maximum(responses.max(axis=0), 0)
        grad_logits = softmax(pooled @ self.output + self.output_bias)
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = (grad_logits @ self.output.T) * (pooled > 0)
        grad_kernels = np.zeros_like(self.kernels)
        for tap in range(MAX_FILTER_WIDTH):
            input_bytes = np.take_along_axis(windows, max_positions + tap, axis=1)
            np.add.at(
                grad_kernels[tap],
                (input_bytes, np.arange(pooled.shape[1])),
                grad_pooled,
            )
        return (
            grad_kernels * _active_tap_mask(),
            pooled.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        """Return the convolution outputs with shape (positions, windows, filters)."""
        columns = windows.T.astype(np.intp, order="C")
        n_positions = windows.shape[1] - MAX_FILTER_WIDTH + 1
        responses = self.kernels[0].take(columns[:n_positions], axis=0)
        for tap in range(1, MAX_FILTER_WIDTH):
            responses += self.kernels[tap].take(
                columns[tap : tap + n_positions], axis=0
            )
        return responses


def train_network(windows: np.ndarray, labels: np.ndarray, steps: int) -> ByteNetwork:
    """Train with Adam and linear learning rate decay. Sampling is class-balanced, so the logits encode no prior."""
    rng = np.random.default_rng(0)
    class_counts = np.bincount(labels)
    n_filters = len(FILTER_WIDTHS) * FILTERS_PER_WIDTH
    parameters = (
        (
            rng.normal(0, 0.1, (MAX_FILTER_WIDTH, 256, n_filters)) * _active_tap_mask()
        ).astype(np.float32),
        rng.normal(0, 0.1, (n_filters, len(class_counts))).astype(np.float32),
        np.zeros(len(class_counts), np.float32),
    )
    network = ByteNetwork(*parameters)
    moments = [
        (np.zeros_like(parameter), np.zeros_like(parameter)) for parameter in parameters
    ]
    batches = rng.choice(
        len(labels),
        (steps, _BATCH_WINDOWS),
        p=1 / (len(class_counts) * class_counts[labels]),
    )
    for step, batch in enumerate(batches, start=1):
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
        gradients = network.gradients(windows[batch], labels[batch])
        for parameter, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4)
            )
            parameter -= learning_rate * (update + _WEIGHT_DECAY * parameter)
    return network


def softmax(logits: np.ndarray) -> np.ndarray:
    """Compute the row-wise softmax."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _active_tap_mask() -> np.ndarray:
    return np.arange(MAX_FILTER_WIDTH)[:, None, None] < np.repeat(
        FILTER_WIDTHS, FILTERS_PER_WIDTH
    )
