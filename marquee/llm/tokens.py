"""Tokenize documents into chunks of token ids that fit a training sequence."""

import os
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from marquee.llm.arrays import (
    sizes_to_offsets,
    parent_row_indices,
    positions_within_rows,
    get_string_buffers,
)
from marquee.llm.texts import SLICE_BYTES, Batches, map_slices, split_words, whole_text

TOKEN_ID_DTYPE = np.dtype("<u4")
_MAX_CACHED_BYTES = 1 << 22
_PLAIN_WORD_PATTERN = "^(?P<letters>[A-Za-z]+)(?P<signs>[!-@]*)$"
_PROBE_TEXT = " It's  2\tDays\nLATE , no?! Déjà vu42.\r\n"


def read_tokenizer_json(name: str, folder: str | None = None) -> str:
    """Read a `tokenizers` JSON file from `folder`, which defaults to `$TOKENIZER_DIR`."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer with no truncation or padding that encodes special tokens as plain text."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return tokenizer


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_json: str,
    *,
    capacity: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and return one row per chunk.

    The output columns are `doc_id`, `piece`, `start`, `length` and `ids` (little-endian uint32).
    Only documents longer than `capacity` are split, into full chunks and a remainder.
    `tokenizer_json` is the content of a `tokenizers` file. If the tokenizer is case-insensitive,
    drops whitespace and splits punctuation and digits from letters, `by_word` produces the same
    ids several times faster.

    A null or empty text yields one chunk containing only `end_id`. Duplicate rows and rows with a
    null id are processed normally. Other columns are ignored, and empty input yields no rows.
    """
    if by_word and not _supports_word_encoding(load_tokenizer(tokenizer_json)):
        raise ValueError(
            "this tokenizer gives other ids word by word than for whole texts"
        )
    broadcast_json = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize(batches: Batches) -> Batches:
        encoder = (_CachingWordEncoder if by_word else _TextEncoder)(
            load_tokenizer(broadcast_json.value)
        )
        for batch in batches:
            ids, offsets = encoder.encode(batch["text"])
            ids_with_eos = np.insert(ids, offsets[1:], end_id)
            yield _split_into_chunks(
                batch["doc_id"], ids_with_eos, np.diff(offsets) + 1, capacity
            )

    texts = docs.select("doc_id", whole_text("text").alias("text"))
    chunk_fields = StructType.fromDDL("piece int, start long, length long, ids binary")
    schema = StructType([texts.schema["doc_id"], *chunk_fields])
    return map_slices(texts, tokenize, schema, limit=2 * SLICE_BYTES)


def _supports_word_encoding(tokenizer: Tokenizer) -> bool:
    probe = pa.array([_PROBE_TEXT])
    expected_ids, _ = _TextEncoder(tokenizer).encode(probe)
    return np.array_equal(expected_ids, _CachingWordEncoder(tokenizer).encode(probe)[0])


def _split_into_chunks(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths // capacity)
    doc_indices = parent_row_indices(chunk_counts)
    chunk_indices = positions_within_rows(chunk_counts)
    chunk_lengths = np.minimum(
        doc_lengths[doc_indices] - chunk_indices * capacity, capacity
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * capacity,
            "length": chunk_lengths,
            "ids": _to_binary_array(ids, chunk_lengths),
        }
    )


def _to_binary_array(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = (sizes_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


class _TextEncoder:
    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        ids = [
            np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids,
                TOKEN_ID_DTYPE,
            )
            for text in texts.to_pylist()
        ]
        return np.concatenate(ids), sizes_to_offsets(
            [len(token_ids) for token_ids in ids]
        )


class _CachingWordEncoder:
    """Word-level encoder with a per-task cache that calls the tokenizer only on cache misses."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_counts = split_words(texts)
        dict_encoded = words.dictionary_encode()
        letters, suffixes = pc.extract_regex(
            dict_encoded.dictionary, _PLAIN_WORD_PATTERN
        ).flatten()
        base_words = pc.coalesce(pc.ascii_lower(letters), dict_encoded.dictionary)
        part_ids = self._ids_of(pa.concat_arrays([base_words, suffixes.fill_null("")]))
        ids = pc.binary_join_element_wise(
            part_ids[: len(base_words)], part_ids[len(base_words) :], b""
        )
        data, offsets = get_string_buffers(
            ids.cast(pa.large_binary()).take(dict_encoded.indices)
        )
        return (
            data.view(TOKEN_ID_DTYPE),
            offsets[sizes_to_offsets(word_counts)] // TOKEN_ID_DTYPE.itemsize,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        cache_indices = pc.index_in(words, self._words)
        cache_misses = (
            words.filter(cache_indices.is_null()).cast(pa.string()).dictionary_encode()
        )
        new_words = cache_misses.dictionary
        new_ids = pa.array(
            map(self._encode_word, new_words.to_numpy(False)), pa.binary()
        )
        ids = self._ids.take(cache_indices)
        # Frequent words appear early, so no eviction is needed once the cache is full.
        if self._words.nbytes < _MAX_CACHED_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        return pc.replace_with_mask(
            ids, cache_indices.is_null(), new_ids.take(cache_misses.indices)
        )

    def _encode_word(self, word: str) -> bytes:
        # Normalization and pre-tokenization cost three times as much as the model and are no-ops for a-z.
        if word.isascii() and word.isalpha():
            ids = [token.id for token in self._tokenizer.model.tokenize(word)]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)
