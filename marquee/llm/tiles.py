"""Exact cosine similarity per tile: a hash bucket's `left` vector block against its `right` block."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from marquee.llm.projections import ProjectionTables, normalize_vectors
from marquee.llm.texts import Batches

TILE_KEYS = ["bucket", "left", "right"]


def compare_tiles(batches: Batches, tables: ProjectionTables, cosine: float) -> Batches:
    """Yield each linked `node` with its weighted degree (`links`) and component `root`, per tile.

    Input rows must be sorted by `TILE_KEYS`.
    """
    for tile in _iter_tiles(batches):
        unit_vectors, blocks = (
            normalize_vectors(tile["embedding"]),
            tile["block"].to_numpy(),
        )
        left, right = (
            np.flatnonzero(blocks == tile[side][0].as_py()) for side in TILE_KEYS[1:]
        )
        src, dst = np.divmod(
            np.flatnonzero(unit_vectors[left] @ unit_vectors[right].T >= cosine),
            len(right),
        )
        src, dst = left[src], right[dst]
        is_unique_pair = (blocks[src] != blocks[dst]) | (src < dst)
        if not is_unique_pair.any():
            continue
        src, dst = _deduplicate_links(
            tile, unit_vectors, src[is_unique_pair], dst[is_unique_pair], tables
        )
        endpoints = np.concatenate([src, dst])
        neighbors = np.concatenate([dst, src])
        degrees = np.bincount(
            endpoints, tile["weight"].to_numpy()[neighbors], len(tile)
        ).astype(np.int64)
        ids = tile["node"].to_numpy()
        roots = _connected_components(len(tile), src, dst)
        yield pa.record_batch(
            {"node": ids, "links": degrees, "root": ids[roots]}
        ).filter(degrees > 0)


def _iter_tiles(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield tiles, buffering across batch boundaries. Single-row tiles are skipped, except the last."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        keys = np.stack([rows[name].to_numpy() for name in TILE_KEYS])
        starts = [0, *np.flatnonzero(np.diff(keys).any(axis=0)) + 1]
        yield from (
            rows[start:stop] for start, stop in pairwise(starts) if stop - start > 1
        )
        pending = [rows[starts[-1] :]]
    yield from pending


def _deduplicate_links(
    tile: pa.RecordBatch,
    unit_vectors: np.ndarray,
    src: np.ndarray,
    dst: np.ndarray,
    tables: ProjectionTables,
) -> tuple[np.ndarray, np.ndarray]:
    """Drop links whose endpoints are in the same clique or share a bucket in an earlier hash table."""
    cliques = tile["clique"].dictionary_encode().indices.fill_null(-1).to_numpy()
    is_new = (cliques[src] < 0) | (cliques[src] != cliques[dst])
    src, dst = src[is_new], dst[is_new]
    linked_nodes = np.flatnonzero(np.bincount(np.concatenate([src, dst])))
    bucket_keys = np.zeros((tables.count, len(tile)), np.int64)
    bucket_keys[:, linked_nodes] = tables.buckets(unit_vectors[linked_nodes]).T
    bucket = tile["bucket"][0].as_py()
    for table_keys in bucket_keys:
        if not len(src) or table_keys[src[0]] == bucket:
            break
        is_new = table_keys[src] != table_keys[dst]
        src, dst = src[is_new], dst[is_new]
    return src, dst


def _connected_components(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each of `count` nodes with the lowest index in its component, given edges (`src`, `dst`)."""
    roots = np.arange(count)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
