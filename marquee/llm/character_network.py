"""A small character-level CNN that classifies text spans using their surrounding context."""

import string
from collections.abc import Iterable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from marquee.llm.arrays import sigmoid

Weights = dict[str, np.ndarray]

CONTEXT_LENGTH = 24
_SPAN_LENGTH = 40
_WINDOW_LENGTH = 2 * CONTEXT_LENGTH + _SPAN_LENGTH
_EMBEDDING = 12
_KERNEL = 5
_FILTERS = 40
_HIDDEN = 32
_BATCH_SIZE = 64
# ASCII maps to itself and non-ASCII to 127. Codes inside the span are offset by 128. 0 is padding.
_VOCAB_SIZE = 256
# Each embedding sums a per-code and a per-class vector, so that rare characters generalize.
_CHAR_CLASSES = np.arange(_VOCAB_SIZE)
for _alike in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
    _members = np.frombuffer(_alike.encode(), np.uint8).astype(np.int64)
    _CHAR_CLASSES[_members], _CHAR_CLASSES[_members + 128] = (
        _members[0],
        _members[0] + 128,
    )


def encode_span_windows(
    spans: Iterable[tuple[str, int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return character code windows for each (text, start, end), and each window's span index.

    Long spans are split into as many windows as needed to cover them.
    """
    windows, span_indices = [], []
    for span_index, (text, start, end) in enumerate(spans):
        left_context = text[max(start - CONTEXT_LENGTH, 0) : start].rjust(
            CONTEXT_LENGTH, "\0"
        )
        for offset in range(start, max(end, start + 1), _SPAN_LENGTH):
            chunk = text[
                max(min(offset, end - _SPAN_LENGTH), start) : min(
                    offset + _SPAN_LENGTH, end
                )
            ]
            window = (left_context + chunk + text[end : end + CONTEXT_LENGTH]).ljust(
                _WINDOW_LENGTH, "\0"
            )
            codes = (
                np.frombuffer(window.encode("utf-32-le"), "<u4")
                .clip(max=127)
                .astype(np.uint8)
            )
            codes[CONTEXT_LENGTH : CONTEXT_LENGTH + len(chunk)] += 128
            windows.append(codes)
            span_indices.append(span_index)
    return np.array(windows, np.uint8).reshape(-1, _WINDOW_LENGTH), np.array(
        span_indices, np.int64
    )


def predict_span_logits(
    weights: Weights, spans: list[tuple[str, int, int]]
) -> np.ndarray:
    """Return the maximum logit across each span's windows."""
    codes, span_indices = encode_span_windows(spans)
    logits = np.full(len(spans), -np.inf)
    for batch_start in range(0, len(codes), _BATCH_SIZE):
        batch = slice(batch_start, batch_start + _BATCH_SIZE)
        np.maximum.at(logits, span_indices[batch], forward(weights, codes[batch])[-1])
    return logits


def init_weights(rng: np.random.Generator) -> Weights:
    shapes_and_scales = {
        "codes": ((_VOCAB_SIZE, _EMBEDDING), 0.1),
        "classes": ((_VOCAB_SIZE, _EMBEDDING), 1.0),
        "filters": ((_EMBEDDING * _KERNEL, _FILTERS), (_EMBEDDING * _KERNEL) ** -0.5),
        "filter_bias": (_FILTERS, 0.0),
        "hidden": ((2 * _FILTERS, _HIDDEN), (2 * _FILTERS) ** -0.5),
        "hidden_bias": (_HIDDEN, 0.0),
        "output": (_HIDDEN, _HIDDEN**-0.5),
    }
    return {
        name: scale * rng.standard_normal(shape, np.float32)
        for name, (shape, scale) in shapes_and_scales.items()
    }


def forward(weights: Weights, codes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return embedding patches, feature maps, max/mean pools, hidden activations and logits."""
    embedded = (weights["codes"] + weights["classes"][_CHAR_CLASSES])[codes]
    patches = sliding_window_view(embedded, _KERNEL, axis=1).reshape(
        -1, _EMBEDDING * _KERNEL
    )
    conv = np.maximum(patches @ weights["filters"] + weights["filter_bias"], 0)
    conv = conv.reshape(len(codes), -1, _FILTERS)
    pooled = np.hstack([conv.max(axis=1), conv.mean(axis=1)])
    hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)
    return patches, conv, pooled, hidden, hidden @ weights["output"]


def compute_gradients(
    weights: Weights, codes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss by backpropagation."""
    patches, conv, pooled, hidden, logits = forward(weights, codes)
    grad_logits = (sigmoid(logits) - labels) / len(labels)
    grad_hidden = np.outer(grad_logits, weights["output"]) * (hidden > 0)
    grad_max, grad_mean = np.hsplit(grad_hidden @ weights["hidden"].T, 2)
    is_argmax = np.arange(conv.shape[1])[:, None] == conv.argmax(axis=1, keepdims=True)
    grad_conv = (is_argmax * grad_max[:, None] + grad_mean[:, None] / conv.shape[1]) * (
        conv > 0
    )
    grad_patches = (grad_conv @ weights["filters"].T).reshape(
        len(codes), -1, _EMBEDDING, _KERNEL
    )
    grad_embedded = np.zeros((*codes.shape, _EMBEDDING), patches.dtype)
    for shift in range(_KERNEL):
        grad_embedded[:, shift : shift + conv.shape[1]] += grad_patches[..., shift]
    grad_codes = _sum_by_code(codes.ravel(), grad_embedded.reshape(-1, _EMBEDDING))
    return {
        "codes": grad_codes,
        "classes": _sum_by_code(_CHAR_CLASSES, grad_codes),
        "filters": patches.T @ grad_conv.reshape(-1, _FILTERS),
        "filter_bias": grad_conv.sum(axis=(0, 1)),
        "hidden": pooled.T @ grad_hidden,
        "hidden_bias": grad_hidden.sum(axis=0),
        "output": hidden.T @ grad_logits,
    }


def train_network(
    spans: list[tuple[str, int, int]], labels: np.ndarray, steps: int, seed: int
) -> Weights:
    """Train the network with Adam, decaying the learning rate toward zero over `steps` batches."""
    rng = np.random.default_rng(seed)
    weights, (codes, span_indices) = init_weights(rng), encode_span_windows(spans)
    first_moments, second_moments = ({name: 0.0 for name in weights} for _ in range(2))
    for step in range(1, steps + 1):
        batch = rng.integers(len(codes), size=_BATCH_SIZE)
        lr = 0.01 * (1 - step / (steps + 1)) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for name, grad in compute_gradients(
            weights, codes[batch], labels[span_indices[batch]]
        ).items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * grad
            second_moments[name] = 0.99 * second_moments[name] + 0.01 * grad**2
            weights[name] -= (
                lr * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights


def _sum_by_code(codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.stack(
        [np.bincount(codes, column, _VOCAB_SIZE) for column in rows.T], axis=1
    )
