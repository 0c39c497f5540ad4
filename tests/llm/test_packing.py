import random
import zlib
from collections import defaultdict
from itertools import accumulate
from unittest import mock

import numpy as np
import pytest

from marquee.llm.jobs import TOKENIZER_FILE, sequence_packing
from marquee.llm.packing import pack_best_fit, pack_chunks, assemble_sequences
from marquee.llm.tokens import (
    TOKEN_ID_DTYPE,
    load_tokenizer,
    tokenize_into_chunks,
    read_tokenizer_json,
)
from marquee.workspace import create_local_df, written
from tests.llm.corpus import documents, with_colliding_columns, create_docs_df
from tests.support import read_input_rows, to_records, values


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return read_tokenizer_json(TOKENIZER_FILE)


def reference_chunks(tokenizer: str, docs, capacity: int) -> list[tuple]:
    encoder, chunks = load_tokenizer(tokenizer), []
    for doc_id, text in docs:
        token_ids = np.array(
            [*encoder.encode(text or "", add_special_tokens=False).ids, 1],
            TOKEN_ID_DTYPE,
        )
        for chunk_index, chunk in enumerate(
            np.split(token_ids, range(capacity, len(token_ids), capacity))
        ):
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    chunk_index * capacity,
                    len(chunk),
                    chunk.tobytes(),
                )
            )
    return chunks


def check_sequence_lengths(packed_rows: list[dict], capacity: int) -> list[int]:
    """Assert that sequences are contiguous and within capacity, and return their token counts."""
    sequences, token_counts = defaultdict(list), []
    for row in packed_rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"] or 0))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        *expected_offsets, token_count = accumulate(lengths, initial=0)
        assert list(offsets) == expected_offsets and token_count <= capacity
        token_counts.append(token_count)
    return token_counts


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    bins, offsets = pack_best_fit([6, 7, 3, 4, 1], capacity=10)
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 1, 0, 4], [0, 0, 7, 6, 0])


@pytest.mark.parametrize("by_word", [False, True])
def test_chunks_match_full_text_tokenization(spark, tokenizer, by_word):
    rng = random.Random(1)
    fragments = [*"aeIJT'.,!<7 \n\t\x1c\xa0\0ßΣİ雾🎬̸́̌", "'s", "the", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)]
    texts += [None, "a " * 15, "a " * 16, "word " * 50_000]
    docs_df = documents(spark, texts).coalesce(2)
    chunks_df = tokenize_into_chunks(
        docs_df, tokenizer, capacity=16, end_id=1, by_word=by_word
    )
    assert values(chunks_df, "*") == reference_chunks(tokenizer, enumerate(texts), 16)


def test_by_word_mode_rejects_whitespace_preserving_tokenizer(spark):
    byte_bpe_tokenizer = read_tokenizer_json("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="word by word"):
        tokenize_into_chunks(
            documents(spark, []), byte_bpe_tokenizer, capacity=8, end_id=1, by_word=True
        )


def test_tree_merge_combines_underfilled_leaf_bins(spark):
    rng = random.Random(2)
    lengths = [(rng.randint(1, 12),) for _ in range(300)]
    chunks_df = create_local_df(spark, lengths, "length long")
    packed_rows = to_records(pack_chunks(chunks_df, 400, leaf_items=8, fan_in=4))
    assert sorted((row["length"],) for row in packed_rows) == sorted(lengths)
    # Without merging, each of the 38 leaves would produce a sequence. The lower bound is five.
    assert len(check_sequence_lengths(packed_rows, 400)) <= 7


def test_preserves_bins_that_cannot_be_merged(spark):
    packed_df = pack_chunks(
        spark.range(60).selectExpr("6 AS length"), 10, leaf_items=4, fan_in=4
    )
    assert check_sequence_lengths(to_records(packed_df), 10) == [6] * 60


def test_edge_case_documents_round_trip_through_sequences(spark, tokenizer):
    rows = [(1, None), (2, ""), (3, "same row"), (3, "same row"), (None, "no id " * 9)]
    docs_df = with_colliding_columns(create_docs_df(spark, rows), "piece ids length")
    chunks_df = tokenize_into_chunks(docs_df, tokenizer, capacity=8, end_id=1)
    packed_df = pack_chunks(
        with_colliding_columns(chunks_df, "offset sequence_id row item size bin node"),
        8,
    )
    unpacked = [
        (doc_id, bytes(sequence.ids[4 * (end - length) : 4 * end]))
        for sequence in assemble_sequences(packed_df).collect()
        for doc_id, length, end in zip(*sequence[2:], accumulate(sequence.lengths))
    ]
    expected = [(chunk[0], chunk[-1]) for chunk in reference_chunks(tokenizer, rows, 8)]
    assert sorted(unpacked, key=str) == sorted(expected, key=str)


def test_accepts_empty_input_and_null_lengths_but_rejects_oversized_chunks(spark):
    def pack_lengths(*lengths):
        return to_records(
            pack_chunks(
                create_local_df(spark, [(n,) for n in lengths], "length long"), 8
            )
        )

    assert pack_lengths() == []
    assert check_sequence_lengths(pack_lengths(None, 8), 8) == [8]
    with pytest.raises(ValueError, match="does not fit"):
        pack_lengths(9)


def test_sequence_count_is_within_one_of_lower_bound_on_sample(
    spark, tiny_dir, tokenizer
):
    docs = [
        (doc["doc_id"], doc["text"]) for doc in read_input_rows(tiny_dir, "documents")
    ]
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in reference_chunks(tokenizer, docs, 4096)
    ]
    packed_df = sequence_packing(spark, tiny_dir)
    assert values(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)
    token_counts = check_sequence_lengths(to_records(packed_df), 4096)
    assert len(token_counts) <= -(-sum(token_counts) // 4096) + 1


def test_token_ids_are_written_once_regardless_of_tree_depth(spark):
    chunks_df = spark.range(40).selectExpr(
        "id % 7 AS length", "binary(string(id)) AS ids"
    )
    with mock.patch("marquee.llm.packing.written", side_effect=written) as write_spy:
        packed_df = pack_chunks(chunks_df, 10, leaf_items=16)
    assert (
        sum(
            "ids:" in call.args[0].schema.simpleString()
            for call in write_spy.call_args_list
        )
        == 1
    )
    assert values(packed_df, "ids", "length") == values(chunks_df, "ids", "length")
