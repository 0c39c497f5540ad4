"""Text column expressions and helpers for processing text in bounded memory."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
)
from pyspark.sql.types import StructType

from marquee.functions.columns import ColumnOrName
from marquee.llm.arrays import (
    slice_by_size,
    mix64,
    positions_within_rows,
    prefix_sums,
    get_string_buffers,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 20
# Fixed per-row overhead, so that slices of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 64
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def whole_text(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def word_count(text: ColumnOrName) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(whole_text(text), lit(WORD_PATTERN)).cast("long")


def slice_texts(*texts: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Return row slices of about `limit` bytes. An oversized text is kept whole in its own slice."""
    sizes = sum(
        pc.binary_length(column).to_numpy().astype(np.int64) for column in texts
    )
    return list(slice_by_size(sizes + _ROW_OVERHEAD_BYTES, limit))


def map_texts(
    func: Callable[..., pa.Array], result_type: str, *texts: ColumnOrName
) -> Column:
    """Apply `func` to Arrow arrays of full texts, one size-bounded slice of rows at a time."""

    def apply_by_slice(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[rows] for column in columns))
            for rows in slice_texts(*columns)
        ]
        _release_memory()
        return pa.concat_arrays(results)

    _configure_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply_by_slice, result_type)(*map(whole_text, texts))


def map_slices(
    df: DataFrame,
    func: Callable[[Batches], Batches],
    schema: StructType | str,
    text: str = "text",
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Run `mapInArrow` on slices with about `limit` bytes of column `text`, which must be non-null."""

    def apply_by_slice(batches: Batches) -> Batches:
        slices = (
            batch[rows]
            for batch in batches
            for rows in slice_texts(batch[text], limit=limit)
        )
        yield from func(slices)
        _release_memory()

    _configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(apply_by_slice, schema)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and per-text word counts."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.greater(pc.binary_length(words), 0)
    text_indices = pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy()
    return words.filter(is_non_empty), np.bincount(text_indices, minlength=len(texts))


class WordHashes:
    """Vectorised 64-bit hashes of words and their prefixes."""

    def __init__(self, words: pa.Array):
        data, offsets = get_string_buffers(words)
        self.sizes = np.diff(offsets)
        self._starts = offsets[:-1]
        self._sums = prefix_sums(
            mix64((positions_within_rows(self.sizes) << 8 | data).view(np.uint64))
        )

    def whole(self) -> np.ndarray:
        return mix64(self._sums[self._starts + self.sizes] - self._sums[self._starts])

    def beginnings(self, size: int) -> np.ndarray:
        """Hash the `size`-byte prefix of each word, skipping shorter words."""
        starts = self._starts[self.sizes >= size]
        return self._sums[starts + size] - self._sums[starts]


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the batch size unless already set. Spark's default uses several times 64 MB per task."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 8 * SLICE_BYTES)


def _release_memory() -> None:
    """Release unused Arrow memory, which reused workers would otherwise hold while the JVM needs it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
