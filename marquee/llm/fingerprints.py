"""Document fingerprints that can be used to diff two versions.

A fingerprint is an invertible Bloom lookup table (IBLT) of paragraph digests (Goodrich and
Mitzenmacher, 2011). Subtracting two tables cancels any number of shared paragraphs, and peeling
recovers the rest (Eppstein et al., "What's the Difference?", 2011).

Paragraph order is ignored, and repeated paragraphs count once per occurrence (see
`split_paragraphs`). Null text is treated as empty, and two texts without paragraphs are considered
identical. Fingerprints and comparisons are column expressions, so rows are processed independently.
"""

import base64
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from marquee.functions.columns import ColumnOrName
from marquee.llm.arrays import to_int64_list_array, mix64, parent_row_indices
from marquee.llm.texts import map_texts

# Each table has three subtables of equal width, and a digest is inserted into one cell of each.
NUM_SUBTABLES = 3
DEFAULT_WIDTH = 8
# A cell holds four 32-bit sums: the count, the digests' high and low halves, and their checksums.
_FIELDS_PER_CELL = 4
_DIFF_SCHEMA = "likeness double, removed array<bigint>, added array<bigint>"
_PARAGRAPH_PATTERN = re.compile(r"\S(?:.{255,}?(?:[.!?](?=\s)|[。！？])|.*)")


class _Digests(NamedTuple):
    """Paragraph digests for a batch of tables. A sign of -1 marks a subtracted digest."""

    tables: np.ndarray
    values: np.ndarray
    signs: np.ndarray

    def among(self, table_indices: np.ndarray) -> "_Digests":
        """Filter to `table_indices`, which must be ascending, and reindex those tables from 0."""
        tables, values, signs = (
            field[np.isin(self.tables, table_indices)] for field in self
        )
        return _Digests(np.searchsorted(table_indices, tables), values, signs)


def split_paragraphs(text: str) -> list[str]:
    """Split text into non-blank lines with surrounding whitespace stripped.

    After 256 code points, a sentence boundary also ends a paragraph. Otherwise, any edit to a text
    without line breaks would leave the two versions with no paragraphs in common.
    """
    return [paragraph.rstrip() for paragraph in _PARAGRAPH_PATTERN.findall(text)]


def index_paragraphs_by_digest(text: str) -> dict[int, str]:
    """Map digests to a text's paragraphs, for looking up the digests returned by a comparison."""
    paragraph_counts = Counter(split_paragraphs(text))
    return {
        int.from_bytes(
            xxhash.xxh3_64_digest(paragraph.encode(), occurrence), signed=True
        ): paragraph
        for paragraph, count in paragraph_counts.items()
        for occurrence in range(count)
    }


def compute_fingerprint(text: ColumnOrName, width: int = DEFAULT_WIDTH) -> Column:
    """Return the text's IBLT in base64. It recovers up to about `2 * width` differing paragraphs."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return _encode_base64(
            _build_sketches(_compute_digests(texts), len(texts), width)
        )

    return map_texts(fingerprint_batch, "string", text)


def compare_fingerprints(
    old: ColumnOrName, new: ColumnOrName, width: int = DEFAULT_WIDTH
) -> Column:
    """Return `likeness` and the `removed` and `added` digests, using only two stored fingerprints.

    `likeness` is the Jaccard similarity of the two versions' paragraphs. The result is null if the
    diff is too large to decode at `width`, or if either input is not a fingerprint of that width.
    """

    def compare_batch(old_batch: pa.Array, new_batch: pa.Array) -> pa.Array:
        (old_tables, old_valid), (new_tables, new_valid) = _decoded(
            old_batch, width
        ), _decoded(new_batch, width)
        diff, is_decoded = _peel(old_tables - new_tables)
        columns = _build_diff_columns(
            diff, (old_tables + new_tables)[:, 0, :, 0].sum(axis=1, dtype=np.int64)
        )
        null_mask = pa.array(~(is_decoded & old_valid & new_valid))
        return pa.StructArray.from_arrays(
            list(columns.values()), list(columns), mask=null_mask
        )

    return map_texts(compare_batch, _DIFF_SCHEMA, old, new)


def compare_versions(
    old: ColumnOrName, new: ColumnOrName, width: int = DEFAULT_WIDTH
) -> Column:
    """Diff two texts. Like `compare_fingerprints`, but the result is never null.

    If peeling fails, both sketches are rebuilt at twice the width. The result also includes
    `old_fingerprint` and `new_fingerprint` at the initial width, and the `width` that succeeded.
    """

    def compare_batch(old_batch: pa.Array, new_batch: pa.Array) -> pa.Array:
        count = len(old_batch)
        old_digests = _compute_digests(old_batch)
        new_digests = _compute_digests(new_batch)
        diff, widths = _reconcile(old_digests, new_digests, count, width)
        totals = np.bincount(
            np.concatenate([old_digests.tables, new_digests.tables]), minlength=count
        )
        columns = _build_diff_columns(diff, totals) | {
            "old_fingerprint": _encode_base64(
                _build_sketches(old_digests, count, width)
            ),
            "new_fingerprint": _encode_base64(
                _build_sketches(new_digests, count, width)
            ),
            "width": pa.array(widths),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    schema = (
        f"{_DIFF_SCHEMA}, old_fingerprint string, new_fingerprint string, width bigint"
    )
    return map_texts(compare_batch, schema, old, new)


def _compute_digests(texts: pa.Array) -> _Digests:
    digests = [index_paragraphs_by_digest(text) for text in texts.to_pylist()]
    values = np.array([digest for row in digests for digest in row], np.int64).view(
        np.uint64
    )
    tables = parent_row_indices(np.array([len(row) for row in digests]))
    return _Digests(tables, values, np.ones(len(values), np.int32))


def _reconcile(
    old_digests: _Digests, new_digests: _Digests, count: int, width: int
) -> tuple[_Digests, np.ndarray]:
    """Return the differing digests of `count` version pairs and the width needed to decode each."""
    pending, widths, parts = np.arange(count), np.zeros(count, np.int64), []
    while len(pending):
        old, new = (
            _build_sketches(side.among(pending), len(pending), width)
            for side in (old_digests, new_digests)
        )
        diff, is_decoded = _peel(old - new)
        diff = diff.among(np.flatnonzero(is_decoded))
        parts.append(diff._replace(tables=pending[is_decoded][diff.tables]))
        widths[pending] = width
        pending, width = pending[~is_decoded], 2 * width
    return _concat_digests(parts), widths


def _build_sketches(digests: _Digests, count: int, width: int) -> np.ndarray:
    tables = np.zeros((count, NUM_SUBTABLES, width, _FIELDS_PER_CELL), np.uint32)
    _insert_digests(tables, digests)
    return tables


def _insert_digests(tables: np.ndarray, digests: _Digests) -> None:
    values, width = digests.values, tables.shape[2]
    fields = np.stack(
        [np.ones_like(values), values >> np.uint64(32), values, mix64(values)], axis=1
    )
    entries = fields.astype(np.uint32) * digests.signs.view(np.uint32)[:, None]
    for subtable in range(NUM_SUBTABLES):
        offsets = (mix64(values + np.uint64(subtable + 1)) % np.uint64(width)).astype(
            np.int64
        )
        cells = (digests.tables * NUM_SUBTABLES + subtable) * width + offsets
        flat_indices = cells[:, None] * _FIELDS_PER_CELL + np.arange(_FIELDS_PER_CELL)
        np.add.at(tables.reshape(-1), flat_indices.ravel(), entries.ravel())


def _peel(tables: np.ndarray) -> tuple[_Digests, np.ndarray]:
    """Peel pure cells until none remain. Return their digests and a mask of fully decoded tables."""
    cells = tables.reshape(-1, _FIELDS_PER_CELL)
    cells_per_table = NUM_SUBTABLES * tables.shape[2]
    parts = []
    for _ in range(cells_per_table):
        singletons = np.flatnonzero(np.abs(cells[:, 0].view(np.int32)) == 1)
        _, high, low, checksum = (
            (cells[singletons] * cells[singletons, :1]).astype(np.uint64).T
        )
        values = high << np.uint64(32) | low
        is_pure = mix64(values).astype(np.uint32) == checksum
        singletons = singletons[is_pure]
        values = values[is_pure]
        table_indices = singletons // cells_per_table
        # Deduplicate, because a digest can occupy several pure cells at once.
        _, first = np.unique(
            values ^ mix64(table_indices.view(np.uint64)), return_index=True
        )
        peeled = _Digests(
            table_indices[first],
            values[first],
            cells[singletons[first], 0].view(np.int32),
        )
        parts.append(peeled)
        if not len(first):
            break
        _insert_digests(tables, peeled._replace(signs=-peeled.signs))
    return _concat_digests(parts), ~tables.any(axis=(1, 2, 3))


def _concat_digests(parts: list[_Digests]) -> _Digests:
    return _Digests(*map(np.concatenate, zip(*parts)))


def _build_diff_columns(diff: _Digests, totals: np.ndarray) -> dict[str, pa.Array]:
    """Build the diff columns. `totals` counts both versions' paragraphs, so shared ones count twice."""
    order = np.lexsort((diff.values.view(np.int64), diff.tables))
    tables, values, signs = (field[order] for field in diff)
    diff_counts = np.bincount(tables, minlength=len(totals))
    columns = {
        "likeness": pa.array(1 - 2 * diff_counts / np.maximum(totals + diff_counts, 1))
    }
    for name, mask in (("removed", signs > 0), ("added", signs < 0)):
        sizes = np.bincount(tables[mask], minlength=len(totals))
        columns[name] = to_int64_list_array(values[mask], sizes)
    return columns


def _encode_base64(tables: np.ndarray) -> pa.Array:
    return pa.array(
        [base64.b64encode(table).decode() for table in tables.astype("<u4")]
    )


def _decoded(fingerprints: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    tables = np.zeros(
        (len(fingerprints), NUM_SUBTABLES, width, _FIELDS_PER_CELL), np.uint32
    )
    valid = np.ones(len(fingerprints), bool)
    for row, encoded in enumerate(fingerprints.to_pylist()):
        try:
            tables[row] = np.frombuffer(base64.b64decode(encoded), "<u4").reshape(
                tables.shape[1:]
            )
        except ValueError:
            valid[row] = False
    return tables, valid
