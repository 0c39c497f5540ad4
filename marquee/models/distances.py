"""Matrix operations for the nearest-neighbour search, run inside Spark tasks on Arrow batches."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Distances are computed in chunks of about this many elements to bound a task's memory.
_CHUNK_ELEMENTS = 4_000_000


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def find_k_nearest(
    queries: np.ndarray, points: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indexes and squared distances of each query's `count` nearest points, in order."""
    count = min(count, len(points))
    indexes, distances = [], []
    for chunk in np.array_split(
        queries, 1 + len(queries) * len(points) // _CHUNK_ELEMENTS
    ):
        sq_distances = (
            (chunk**2).sum(1)[:, None] - 2 * chunk @ points.T + (points**2).sum(1)
        )
        top_k = np.argpartition(sq_distances, count - 1)[:, :count]
        top_k = np.take_along_axis(
            top_k, np.take_along_axis(sq_distances, top_k, 1).argsort(1), 1
        )
        indexes.append(top_k)
        distances.append(np.take_along_axis(sq_distances, top_k, 1))
    return np.concatenate(indexes), np.concatenate(distances)


def visit_cells(
    batches: Iterator[pa.RecordBatch], pivots, probes: int
) -> Iterator[pa.RecordBatch]:
    """Add `cells`: the indexes of each vector's nearest broadcast `pivots`, its own cell first."""
    for batch in batches:
        cells, _ = find_k_nearest(as_matrix(batch["vector"]), pivots.value, probes)
        yield batch.append_column("cells", pa.array(list(cells), pa.list_(pa.int32())))


def probes_to_find(
    batches: Iterator[pa.RecordBatch], sample: np.ndarray, pivots, count: int
) -> Iterator[pa.RecordBatch]:
    """Yield the distance and probes needed for each sampled query's nearest vectors per batch."""
    cell_order, _ = find_k_nearest(sample, pivots.value, len(pivots.value))
    probes_for_cell = cell_order.argsort(1) + 1
    for batch in batches:
        points = as_matrix(batch["vector"])
        indexes, distances = find_k_nearest(sample, points, count)
        cells, _ = find_k_nearest(points[indexes.ravel()], pivots.value, 1)
        query_ids = np.arange(len(sample)).repeat(indexes.shape[1])
        probes = probes_for_cell[query_ids, cells.ravel()]
        yield pa.record_batch(
            {"query": query_ids, "distance": distances.ravel(), "probes": probes}
        )


def search_cell(queries: pa.Table, members: pa.Table, count: int) -> pa.Table:
    """Return the `count` nearest members of a cell for each query that probes it."""
    indexes = np.empty((0, 0), int)
    distances = np.empty(0)
    if len(queries) and len(members):
        points = as_matrix(members["point"])
        indexes, distances = find_k_nearest(as_matrix(queries["query"]), points, count)
    return pa.table(
        {
            "shape": queries["shape"].take(
                np.arange(len(indexes)).repeat(indexes.shape[1])
            ),
            "neighbour": members["name"].take(indexes.ravel()),
            "distance": distances.ravel(),
        }
    )
