"""Vectorised word shingling and similarity sketches for Arrow text arrays."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marquee.llm.arrays import (
    mix64,
    sizes_to_offsets,
    parent_row_indices,
    positions_within_rows,
)
from marquee.llm.texts import WordHashes, split_words

_EMPTY_BIN = np.iinfo(np.uint64).max
_ROUND_SHIFT = 48


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `shingle_size`-word shingles.

    ASCII letters are lowercased. A text with fewer words yields one shingle, or none if it has no words.
    """
    words, word_counts = split_words(pc.ascii_lower(texts))
    hashes = WordHashes(words).whole()
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_size + 1, 1), 0
    )
    starts = np.repeat(
        sizes_to_offsets(word_counts)[:-1], shingle_counts
    ) + positions_within_rows(shingle_counts)
    available_words = np.repeat(word_counts, shingle_counts)
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_size):
        shingles = mix64(
            shingles
            + hashes.take(starts + offset, mode="clip") * (available_words > offset)
        )
    return [
        _sorted_unique(shingles[start:stop])
        for start, stop in pairwise(sizes_to_offsets(shingle_counts))
    ]


def compute_similarity_sketches(sets: list[np.ndarray], num_bins: int) -> np.ndarray:
    """Compute fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017), one row per set.

    Each round hashes every element to a bin and a value. Bins keep their minimum value, with
    earlier rounds taking precedence. A set is complete once no bin is empty, which takes one round
    for large sets. The last `num_bins` rounds each target one bin, so a non-empty set fills every
    bin. The probability that two sets match in a bin equals their Jaccard similarity, and Chernoff
    bounds hold.
    """
    sketches = np.full((len(sets), num_bins), _EMPTY_BIN)
    elements = np.concatenate(sets)
    set_indices = parent_row_indices([len(members) for members in sets])
    has_empty_bins = np.ones(len(sets), bool)
    for round_index, salt in enumerate(mix64(np.arange(2 * num_bins, dtype=np.uint64))):
        if not len(elements):
            break
        hashes = mix64(elements ^ salt)
        bins = (
            (hashes % np.uint64(num_bins)).view(np.int64)
            if round_index < num_bins
            else round_index - num_bins
        )
        values = np.uint64(round_index << _ROUND_SHIFT) | hashes >> np.uint64(
            64 - _ROUND_SHIFT
        )
        np.minimum.at(sketches.reshape(-1), set_indices * num_bins + bins, values)
        has_empty_bins[has_empty_bins] = (sketches[has_empty_bins] == _EMPTY_BIN).any(
            axis=1
        )
        is_active = has_empty_bins[set_indices]
        elements = elements[is_active]
        set_indices = set_indices[is_active]
    return sketches


def compute_band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH key per sketch and band, seeded by band index to keep bands distinct."""
    keys = np.tile(np.arange(num_bands, dtype=np.uint64), (len(sketches), 1))
    for coordinates in np.split(sketches, sketches.shape[1] // num_bands, axis=1):
        keys = mix64(mix64(keys) + coordinates)
    return keys


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return len(left) + len(right) - len(_sorted_unique(np.concatenate([left, right])))


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
