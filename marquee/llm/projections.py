"""Euclidean LSH for unit vectors using quantized Gaussian projections (Datar et al., 2004)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marquee.llm.arrays import mix64

# Cell width as a multiple of the distance threshold; roughly minimizes the number of hash tables.
_WIDTH_PER_DISTANCE = 6.0
_UNRELATED_DISTANCE = math.sqrt(2)


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that two points `distance` apart share a cell in one projection."""
    ratio = width / distance
    tail = math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
    return math.erf(ratio / math.sqrt(2)) - tail


@dataclass
class ProjectionTables:
    """A set of `count` LSH tables, each keyed by `depth` quantized projections."""

    count: int
    depth: int
    width: float
    seed: int
    _drawn: dict = field(default_factory=dict, repr=False)

    @classmethod
    def sized_for(
        cls,
        num_vectors: int,
        cosine: float,
        miss_chance: float,
        bucket_size: int,
        seed: int,
    ) -> "ProjectionTables":
        """Derive `depth` from `bucket_size`, then `count` from the `miss_chance` at `cosine`."""
        distance = math.sqrt(max(2 - 2 * cosine, 1e-6))
        width = _WIDTH_PER_DISTANCE * distance
        log_buckets = math.log(max(num_vectors / bucket_size, 2))
        depth = math.ceil(
            log_buckets / -math.log(collision_probability(_UNRELATED_DISTANCE, width))
        )
        hit_prob = collision_probability(distance, width) ** depth
        return cls(
            math.ceil(math.log(miss_chance) / math.log1p(-hit_prob)), depth, width, seed
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key per table. Keys differ across tables and dimensions."""
        dim = unit_vectors.shape[1]
        if dim not in self._drawn:
            rng = np.random.default_rng([self.seed, dim])
            num_projections = self.count * self.depth
            self._drawn[dim] = (
                rng.standard_normal((dim, num_projections)) / self.width,
                rng.random(num_projections),
                rng.integers(1 << 64, size=num_projections, dtype=np.uint64),
            )
        directions, offsets, salts = self._drawn[dim]
        cells = (
            np.floor(unit_vectors @ directions + offsets)
            .astype(np.int64)
            .view(np.uint64)
        )
        return (
            mix64(cells + salts)
            .reshape(-1, self.count, self.depth)
            .sum(axis=2)
            .view(np.int64)
        )


def normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize finite, non-zero vectors of equal dimension into rows of a float64 matrix."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    # Rescale first to avoid overflow or underflow when squaring.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def group_by_dimension(vectors: pa.Array) -> Iterator[np.ndarray]:
    """Yield the row indices for each distinct vector dimension."""
    dims = pc.list_value_length(vectors).to_numpy()
    return (np.flatnonzero(dims == dim) for dim in np.unique(dims))
