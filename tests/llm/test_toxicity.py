"""The insults and their disguises are made up for the tests."""

import random
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm import deobfuscation
from marquee.llm.deobfuscation import build_lattice, restore_text, viterbi_decode
from marquee.llm.jobs import toxicity_report
from marquee.llm.toxicity import toxicity_score, train_toxicity_model
from marquee.workspace import create_local_df
from tests.llm.corpus import (
    evaluate_column,
    documents,
    random_words,
    with_colliding_columns,
    create_docs_df,
)
from tests.support import read_input_rows, values

INSULTS = ["idiot", "moron", "stupid", "fool", "worthless"]
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(400):
        words = random_words(rng, 40) + rng.choices(INSULTS, k=2 * (doc_id % 4 == 0))
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows]
    rows += [(None, "idiot"), (400, None), (401, ""), rows[0]]
    labels += [(None, 1), (400, 0), (401, None), (999, 1), labels[0]]
    docs_df = with_colliding_columns(
        create_docs_df(spark, rows), "toxic family example place"
    )
    return train_toxicity_model(
        docs_df, create_local_df(spark, labels, LABELS_SCHEMA), sample_per_class=200
    )


def test_restores_obfuscated_words_and_preserves_plain_text(spark, model):
    expected_by_text = {
        "You 1D10T!!!": "you idiot!!!",
        "m o r o n, ka\n$7up1d": "moron, ka\nstupid",
        "s.t.u.p.i.d fo-ol m*ron": "stupid fool moron",
        "stuuuupid foooool w0rthle$$": "stupid fool worthless",
        "s t u p 1 d m 0 r 0 n": "stupid moron",
        "Bade, 2024: 1.5 kale 雾!": "bade, 2024: 1.5 kale 雾!",
        None: "",
    }
    column = restore_text("text", model.characters)
    assert evaluate_column(spark, list(expected_by_text), column) == list(
        expected_by_text.values()
    )


def test_collapses_double_letters_unless_correctly_spelled(spark, model):
    texts = [
        "stuupid iddiot mmoronn fool worthless",
        "stupid idiot moron fool worthless",
    ]
    assert (
        evaluate_column(spark, texts, restore_text("text", model.characters))
        == [texts[1]] * 2
    )
    obfuscated_score, plain_score = evaluate_column(
        spark, texts, toxicity_score("text", model)
    )
    assert obfuscated_score == plain_score


def test_preserves_valid_double_letter_when_single_letter_variant_is_more_frequent(
    spark,
):
    corpus_df = documents(spark, ["to loser " * 200 + "too looser " * 10])
    column = restore_text("text", deobfuscation.train_character_model(corpus_df))
    assert evaluate_column(spark, ["too looser losser"], column) == ["too looser loser"]


def test_viterbi_finds_minimum_cost_path(model):
    ngram_costs = model.characters.value
    rng = random.Random(2)

    def compute_path_cost(path: tuple) -> float:
        text = "".join(candidate for candidate, _ in path)
        return (
            sum(cost for _, cost in path)
            + ngram_costs[deobfuscation._extract_ngrams(pa.array([text]))].sum()
        )

    for _ in range(60):
        lattice = build_lattice("".join(rng.choices("idoté10$. ", k=6)))
        paths = list(product(*(candidates.items() for candidates in lattice)))
        decoded = viterbi_decode(lattice, memoryview(ngram_costs))
        matching_paths = [
            path
            for path in paths
            if "".join(candidate for candidate, _ in path) == decoded
        ]
        assert min(map(compute_path_cost, matching_paths)) == pytest.approx(
            min(map(compute_path_cost, paths)), abs=1e-4
        )


def test_obfuscated_insults_score_like_plain_insults_at_any_position(spark, model):
    clean_text = " ".join(random_words(random.Random(3), 40))
    texts = [None, "", clean_text, f"{clean_text} " * 9000]
    texts += [
        f"{clean_text} idiot moron",
        f"{clean_text} 1d10t m o r o n",
        texts[-1] + "stuuupid " * 400,
    ]
    scores = evaluate_column(spark, texts, toxicity_score("text", model))
    assert 0 < scores[0] == scores[1] <= max(scores[:4]) < 0.1
    assert scores[4] == scores[5] and min(scores[4:]) > 0.7


def test_model_trained_on_empty_data_predicts_non_toxic(spark):
    empty_model = train_toxicity_model(
        documents(spark, []), create_local_df(spark, [], LABELS_SCHEMA)
    )
    assert evaluate_column(spark, ["1d10t"], toxicity_score("text", empty_model)) == [
        pytest.approx(0.1)
    ]
    assert evaluate_column(spark, [], toxicity_score("text", empty_model)) == []


def test_predicts_holdout_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_input_rows(sample_dir, "labels")
    }
    report = values(
        toxicity_report(spark, sample_dir), "doc_id", "held_out", "predicted", "score"
    )
    holdout_ids = {
        doc_id for doc_id, *_ in report if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert {doc_id for doc_id, held_out, *_ in report if held_out} == holdout_ids
    y_true, y_pred = np.array(
        [(labels[r[0]], r[2]) for r in report if r[0] in holdout_ids & {*labels}]
    ).T
    assert 2 * (y_true @ y_pred) / (y_true.sum() + y_pred.sum()) > 0.9

    flipped_labels = [
        (doc_id, toxic ^ (doc_id in holdout_ids)) for doc_id, toxic in labels.items()
    ]
    create_local_df(spark, flipped_labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    rerun_df = toxicity_report(spark, str(tmp_path))
    assert values(rerun_df, "doc_id", "held_out", "predicted", "score") == report
