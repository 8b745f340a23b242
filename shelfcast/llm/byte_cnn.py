"""A single-layer CNN over byte windows: convolution, max pooling, ReLU and softmax."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

WINDOW_BYTES = 128
FILTER_WIDTHS = (1, 2, 3, 4)
FILTERS_PER_WIDTH = 12
PADDING_BYTE = ord(" ")

# Filters are applied two bytes at a time, so the kernel size is rounded up to an even number.
KERNEL_SIZE = max(FILTER_WIDTHS) + max(FILTER_WIDTHS) % 2
CONV_POSITIONS = WINDOW_BYTES - KERNEL_SIZE + 1

_BATCH_WINDOWS = 64
_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class ByteCNN:
    """Byte-level CNN. ``filters[offset, byte, filter]`` is zero beyond each filter's width."""

    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def convolve(self, windows: np.ndarray) -> np.ndarray:
        """Compute each filter's response at every position of every window."""
        return sum(
            table.take(windows[:, offset : offset + CONV_POSITIONS], axis=0)
            for offset, table in enumerate(self.filters)
        )

    def pool(self, windows: np.ndarray) -> np.ndarray:
        """Compute ``convolve(windows).max(axis=1)``, keeping the working set in the CPU cache."""
        columns = np.ascontiguousarray(windows.T).astype(np.intp)
        byte_pairs = columns[:-1] << 8 | columns[1:]
        first_table, *other_tables = self._pair_tables
        pooled = np.full((len(windows), len(self.filter_bias)), -np.inf, np.float32)
        for position in range(CONV_POSITIONS):
            response = first_table.take(byte_pairs[position], axis=0)
            for pair_idx, table in enumerate(other_tables, 1):
                response += table.take(byte_pairs[position + 2 * pair_idx], axis=0)
            np.maximum(pooled, response, out=pooled)
        return pooled

    def head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and class probabilities."""
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = np.einsum("wf,fc->wc", hidden, self.output) + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return self.head(self.pool(windows))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss for each parameter, in field order.

        Gradients flow only through the positions selected by max pooling.
        """
        responses = self.convolve(windows)
        argmax = responses.argmax(axis=1)
        hidden, d_logits = self.head(
            np.take_along_axis(responses, argmax[:, None], axis=1)[:, 0]
        )
        d_logits[np.arange(len(labels)), labels] -= 1
        d_logits /= len(labels)
        d_pooled = np.einsum("wc,fc->wf", d_logits, self.output) * (hidden > 0)
        d_filters = np.zeros_like(self.filters)
        filter_idx = np.arange(hidden.shape[1])
        for offset, table in enumerate(d_filters):
            np.add.at(
                table,
                (np.take_along_axis(windows, argmax + offset, axis=1), filter_idx),
                d_pooled,
            )
        d_output = np.einsum("wf,wc->fc", hidden, d_logits)
        return [
            d_filters * _filter_width_mask(),
            d_pooled.sum(axis=0),
            d_output,
            d_logits.sum(axis=0),
        ]

    @cached_property
    def _pair_tables(self) -> list[np.ndarray]:
        table_pairs = zip(self.filters[::2], self.filters[1::2])
        return [(high[:, None] + low).reshape(2**16, -1) for high, low in table_pairs]


def _filter_width_mask() -> np.ndarray:
    return np.arange(KERNEL_SIZE)[:, None, None] < np.repeat(
        FILTER_WIDTHS, FILTERS_PER_WIDTH
    )


def extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Extract fixed-size windows from ``data`` at ``starts``, padded after ``lengths`` bytes."""
    offsets = np.arange(WINDOW_BYTES)
    windows = data.take(starts[:, None] + offsets, mode="clip")
    windows[offsets >= lengths[:, None]] = PADDING_BYTE
    return windows


def train_network(
    texts: list[bytes], labels: np.ndarray, steps: int, seed: int
) -> ByteCNN:
    """Train with Adam on random windows, truncating about half to simulate short texts."""
    rng = np.random.default_rng(seed)
    n_filters = len(FILTER_WIDTHS) * FILTERS_PER_WIDTH
    n_classes = labels.max() + 1
    weights = [
        (
            rng.normal(0, 0.1, (KERNEL_SIZE, 256, n_filters)) * _filter_width_mask()
        ).astype(np.float32),
        np.zeros(n_filters, np.float32),
        rng.normal(0, 0.1, (n_filters, n_classes)).astype(np.float32),
        np.zeros(n_classes, np.float32),
    ]
    exp_avgs, exp_avg_sqs = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(text) for text in texts])
    ends = np.cumsum(sizes)

    for step in range(1, steps + 1):
        batch_idx = rng.integers(len(texts), size=_BATCH_WINDOWS)
        target_lengths = rng.integers(
            KERNEL_SIZE, 2 * WINDOW_BYTES, size=_BATCH_WINDOWS
        )
        lengths = np.minimum(sizes[batch_idx], np.minimum(target_lengths, WINDOW_BYTES))
        starts = ends[batch_idx] - rng.integers(
            lengths, sizes[batch_idx], endpoint=True
        )
        windows = extract_windows(data, starts, lengths)
        gradients = ByteCNN(*weights).gradients(windows, labels[batch_idx])
        step_size = _LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
        step_size *= (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        for weight, gradient, exp_avg, exp_avg_sq in zip(
            weights, gradients, exp_avgs, exp_avg_sqs
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
            weight -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-6)
    return ByteCNN(*weights)
