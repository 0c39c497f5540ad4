"""Every credential here is made up for the tests, and opens nothing."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from marquee.llm.arrays import sigmoid
from marquee.llm.character_network import (
    forward,
    compute_gradients,
    init_weights,
    encode_span_windows,
)
from marquee.llm.jobs import secret_report, starter_secret_model
from marquee.llm.secret_examples import generate_example_findings
from marquee.llm.secret_patterns import (
    DEFINITE_PATTERNS,
    PREFILTER_PATTERN,
    CANDIDATE_PATTERNS,
    find_spans,
)
from marquee.llm.secret_scan import (
    find_secrets,
    fit_platt_scaling,
    compute_recall_threshold,
    redact_secrets,
    train_secret_model,
)
from marquee.workspace import create_local_df
from tests.llm.corpus import evaluate_column
from tests.support import read_input_rows

ACCESS_KEY = "AKIA" + "MADEUP0123456789"


@pytest.fixture(scope="module")
def model(spark):
    return starter_secret_model(spark)


def reference_spans(text: str, whole: bool = False) -> list[tuple]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    rules = [("assign", assignment_pattern, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20)]
    rules += [("hex", "[0-9a-f]+", 0, 24)]
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_definite_spans_match_reference_and_prefilter_has_no_false_negatives():
    rng = random.Random(1)
    fragments = [
        "Token",
        "toKen",
        "api_key",
        "pwd",
        "AKIA",
        "ABCDEF12",
        "abcdef012345",
        "zzzzzzz",
    ]
    fragments += ["://u:", *"=: \"'é.@_7Z"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(30_000)
    ]
    prefilter_mask = pc.match_substring_regex(
        pa.array(texts), PREFILTER_PATTERN
    ).to_pylist()
    for text, passes_prefilter in zip(texts, prefilter_mask):
        spans = find_spans(text)
        assert [
            span for span in spans if span.kind in DEFINITE_PATTERNS
        ] == reference_spans(text)
        assert passes_prefilter or not spans


def test_backpropagation_agrees_with_finite_differences():
    rng = np.random.default_rng(0)
    weights = {name: array.astype(float) for name, array in init_weights(rng).items()}
    codes, _ = encode_span_windows([("pwd: Xy7!kq2 é", 5, 12), ("key: value", 5, 10)])
    labels = np.array([1.0, 0.0])

    def compute_loss(overrides: dict) -> float:
        logits = forward(weights | overrides, codes)[-1]
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in compute_gradients(weights, codes, labels).items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        finite_difference = (
            compute_loss({name: weights[name] + step})
            - compute_loss({name: weights[name] - step})
        ) / 2
        assert finite_difference == pytest.approx(
            np.sum(gradient * step), rel=1e-4
        ), name


def test_platt_scaling_and_recall_thresholds():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 6, 20_000)
    labels = (rng.random(20_000) < sigmoid(0.4 * logits - 1)).astype(float)
    assert fit_platt_scaling(logits, labels) == pytest.approx([0.4, -1], abs=0.05)
    probabilities = np.array([0.9, 0.1, 0.3, 0.8])
    assert [
        compute_recall_threshold(probabilities, recall) for recall in (0.5, 0.75, 1)
    ] == [0.5, 0.3, 0.1]
    assert compute_recall_threshold(np.array([]), 0.9) == 0.5


def test_model_has_high_recall_and_low_false_positive_rate_on_holdout(spark, model):
    holdout_pdf = generate_example_findings(spark, 3000, seed=99).toPandas()
    holdout_pdf["chance"] = model.probabilities(
        list(zip(holdout_pdf.text, holdout_pdf.start, holdout_pdf.end))
    )
    holdout_pdf["flagged"] = holdout_pdf.chance >= holdout_pdf.kind.map(
        model.thresholds
    )
    rates = holdout_pdf.groupby(["kind", "is_secret"]).flagged.mean()
    assert all(
        rates[kind, True] >= 0.97 and rates[kind, False] <= 0.02
        for kind in CANDIDATE_PATTERNS
    )
    assert holdout_pdf.chance.mean() == pytest.approx(
        holdout_pdf.is_secret.mean(), abs=0.01
    )


def test_model_detects_additional_secrets_and_ignores_benign_candidates(spark, model):
    expected_by_text = {
        "use mk_a1B2c3D4e5F6g7H8i9J0kLmNoPqRsTuVwXyZ now": ["opaque"],
        "pwd: Tr0ub4dor&3": ["named"],
        "postgres://bob:s3cr3tPw@db.example.com/x": ["login"],
        "the key: something else": [],
        "an AbstractSingletonProxyFactoryBean class": [],
        "see https://en.example.org/wiki/List_of_2020_films": [],
        "order 4111111111111111 of 123e4567-e89b-12d3-a456-426614174000": [],
        "password=[REDACTED] ok": [],
    }
    assert evaluate_column(
        spark, list(expected_by_text), find_secrets("text", model)["kind"]
    ) == [*expected_by_text.values()]


def test_redaction_handles_nulls_overlapping_spans_duplicates_and_long_texts(
    spark, model
):
    filler = "🎬 " * 700_000
    texts = [
        None,
        "",
        "clean",
        *[f"token='{'0f' * 20}' {ACCESS_KEY}."] * 2,
        filler + ACCESS_KEY,
    ]
    expected = [
        None,
        "",
        "clean",
        *["token='[REDACTED]' [REDACTED]."] * 2,
        filler + "[REDACTED]",
    ]
    assert evaluate_column(spark, texts, redact_secrets("text", model)) == expected
    assert evaluate_column(spark, expected, find_secrets("text", model)) == [[]] * 6
    assert evaluate_column(spark, [], find_secrets("text", model)) == []


def test_training_requires_both_classes(spark):
    with pytest.raises(ValueError, match="too few"):
        train_secret_model(generate_example_findings(spark, 50).where("is_secret"))


def test_secret_report_matches_reference_on_sample(spark, sample_dir):
    expected = {}
    for doc in read_input_rows(sample_dir, "documents"):
        spans = reference_spans(doc["text"], whole=True)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in DEFINITE_PATTERNS)
        expected[doc["doc_id"]] = (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
    assert {
        row[0]: row[1:] for row in secret_report(spark, sample_dir).collect()
    } == expected


def test_secret_report_assignment_spans_start_at_key_name(spark, tmp_path):
    text = f"🎬 Token = '{ACCESS_KEY}' secret=short {'0f' * 12}pi_key:madeup1 apikey:madeup2"
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs_df = create_local_df(spark, [(1, text, None, None, None)], schema)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    (row,) = secret_report(spark, str(tmp_path)).collect()
    expected_spans = "assign:2:31,access:11:31,hex:46:70,assign:85:99"
    assert row[1:5] == (2, 1, 1, hashlib.sha256(expected_spans.encode()).hexdigest())
    assert set(expected_spans.split(",")) <= set(row.spans.split(","))
