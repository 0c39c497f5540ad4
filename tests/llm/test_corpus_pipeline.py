"""The planted documents and their credential are made up for the test."""

import random
from collections import Counter

import numpy as np

import corpus_pipeline
from marquee.llm import jobs
from marquee.llm.packing import assemble_sequences
from marquee.llm.tokens import TOKEN_ID_DTYPE, load_tokenizer, read_tokenizer_json
from marquee.workspace import create_local_df, written
from tests.llm.corpus import (
    documents,
    random_words,
    with_colliding_columns,
    split_words,
)
from tests.support import read_input_rows, to_records

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_transforms_previous_stage_output(spark, sample_dir):
    sample_rows = [
        tuple(doc.values()) for doc in read_input_rows(sample_dir, "documents")
    ]
    labels = {
        row["doc_id"]: row["toxic"] for row in read_input_rows(sample_dir, "labels")
    }
    long_text = " ".join(random_words(random.Random(1), 20_000))
    injected_docs = {
        -1: long_text,
        -2: f"{long_text} end",
        -3: "password=madeup123",
        -4: None,
        -5: "",
        None: "x",
    }
    injected_rows = [
        (doc_id, text, None, None, None) for doc_id, text in injected_docs.items()
    ]
    docs_df = create_local_df(
        spark, sample_rows + injected_rows + injected_rows[2:4], DOCS_SCHEMA
    )
    outputs = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs_df.columns == corpus_pipeline.DOCUMENT
        input_df = with_colliding_columns(
            docs_df, "score kept redacted size copies length"
        )
        docs_df = written(stage(spark, input_df, sample_dir))
        outputs.append(to_records(docs_df))
    non_toxic, deduplicated, redacted, mixed, _ = (
        Counter(r["doc_id"] for r in output) for output in outputs
    )

    assert sum((doc_id in non_toxic) == toxic for doc_id, toxic in labels.items()) <= 2
    assert injected_docs.keys() <= non_toxic.keys()
    assert injected_docs.keys() - deduplicated.keys() == {-1} and set(
        deduplicated.values()
    ) == {1}
    assert len({row["text"] for row in outputs[1]}) == len(deduplicated)
    assert redacted == deduplicated
    redacted_by_id = {
        row["doc_id"]: (row["text"], row["n_chars"]) for row in outputs[2]
    }
    assert (redacted_by_id[-3], redacted_by_id[-4]) == (
        ("password=[REDACTED]", 19),
        (None, None),
    )
    words_before, words_after = (
        sum(len(split_words(row["text"])) for row in outputs[n]) for n in (2, 3)
    )
    assert abs(words_after - 1.5 * words_before) <= 10_020 and max(mixed.values()) == 2
    assert Counter(row["doc_id"] for row in outputs[4] if row["piece"] == 0) == mixed


def test_sequence_packing_preserves_all_tokens(spark, sample_dir):
    texts = [
        " ".join(random_words(random.Random(word_count), word_count))
        for word_count in (0, 5, 300, 6000)
    ]
    packed_df = written(
        corpus_pipeline.pack_sequences(spark, documents(spark, texts), sample_dir)
    )
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], TOKEN_ID_DTYPE).tolist()
        for row in to_records(assemble_sequences(packed_df))
    }
    actual_token_ids = [[] for _ in texts]
    for piece in packed_df.orderBy("piece").collect():
        actual_token_ids[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ]
    tokenizer = load_tokenizer(read_tokenizer_json(jobs.TOKENIZER_FILE))
    encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert actual_token_ids == [
        [*encoding.ids, jobs.EOS_TOKEN_ID] for encoding in encodings
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    for name, schema in (
        ("documents", DOCS_SCHEMA),
        ("labels", "doc_id long, toxic int"),
    ):
        create_local_df(spark, [], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
