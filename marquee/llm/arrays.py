"""NumPy helpers for hashing and for ragged arrays stored as flat values plus offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to uint64 values."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each row's start offset, followed by the last row's end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_within_rows(sizes: np.ndarray) -> np.ndarray:
    """Return the position of each flattened value within its row."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return uint64 prefix sums with a leading zero, wrapping on overflow."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return sums


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices totaling at most `max_size`. A larger row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of an Arrow string or binary array that has no nulls."""
    binary_array = strings.cast(pa.large_binary())
    if not len(binary_array):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_int64_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Convert ragged rows of 64-bit hashes to an Arrow array matching Spark's `array<bigint>`."""
    return pa.ListArray.from_arrays(
        sizes_to_offsets(sizes).astype(np.int32), values.view(np.int64)
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
