"""Detect and redact credentials using regex patterns and a character-level neural network."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, substring, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from marquee.functions.columns import ColumnOrName, as_column
from marquee.llm.arrays import sigmoid
from marquee.llm.character_network import (
    CONTEXT_LENGTH,
    Weights,
    predict_span_logits,
    train_network,
)
from marquee.llm.secret_patterns import (
    PREFILTER_PATTERN,
    CANDIDATE_PATTERNS,
    find_assignment_starts,
    find_spans,
)
from marquee.llm.texts import map_texts

FINDINGS_SCHEMA = "array<struct<kind: string, start: long, end: long, probability: double, whole_start: long>>"
PLACEHOLDER = "[REDACTED]"


class SecretModel(NamedTuple):
    """Network weights, calibration slope and intercept, and per-kind probability thresholds."""

    weights: Weights
    calibration: np.ndarray
    thresholds: dict[str, float]

    def probabilities(self, spans: list[tuple[str, int, int]]) -> np.ndarray:
        slope, intercept = self.calibration
        return sigmoid(slope * predict_span_logits(self.weights, spans) + intercept)


def train_secret_model(
    findings: DataFrame,
    *,
    recall: float = 0.98,
    max_findings: int = 50_000,
    steps: int = 800,
    seed: int = 0,
) -> SecretModel:
    """Fit a model to at most `max_findings` labelled rows (text, kind, start, end, is_secret).

    A quarter of the texts is held out to calibrate the network with Platt scaling and to lower
    each kind's threshold from 0.5 until it reaches the target `recall`. Rows containing nulls are
    dropped. Raises ValueError if the training or holdout split is then missing either class.
    """
    excerpt_start = greatest(col("start") - CONTEXT_LENGTH, lit(0))
    rows = (
        findings.dropna(subset=["text", "kind", "start", "end", "is_secret"])
        .select(
            substring(
                "text", excerpt_start + 1, col("end") - excerpt_start + CONTEXT_LENGTH
            ).alias("excerpt"),
            (col("start") - excerpt_start).alias("start"),
            (col("end") - excerpt_start).alias("end"),
            "kind",
            "is_secret",
            xxhash64(lit(seed), "text").alias("draw"),
        )
        .orderBy("draw", "start", "end", "kind", "is_secret")
        .limit(max_findings)
        .collect()
    )
    train, holdout = (
        [row for row in rows if (row.draw % 4 == 0) == is_holdout]
        for is_holdout in (False, True)
    )
    if any(len({row.is_secret for row in split}) < 2 for split in (train, holdout)):
        raise ValueError(
            "too few labelled findings: both secrets and harmless ones are needed"
        )
    weights = train_network(
        [row[:3] for row in train], _extract_labels(train), steps, seed
    )

    logits = predict_span_logits(weights, [row[:3] for row in holdout])
    slope, intercept = calibration = fit_platt_scaling(logits, _extract_labels(holdout))
    kinds = np.array([row.kind if row.is_secret else "" for row in holdout])
    thresholds = {
        kind: compute_recall_threshold(
            sigmoid(slope * logits[kinds == kind] + intercept), recall
        )
        for kind in CANDIDATE_PATTERNS
    }
    return SecretModel(weights, calibration, thresholds)


def find_secrets(text: ColumnOrName, model: SecretModel) -> Column:
    """Return the secrets in the full text as `FINDINGS_SCHEMA`, sorted by start and kind.

    The network scores every span. Definite spans are always reported, while candidates must meet
    their kind's threshold. Spans of different kinds may overlap. Null and empty texts have no
    findings. This is a column expression, so each row is evaluated independently.

    Offsets are in code points. `start` points at the secret itself, while `whole_start` also
    includes the name in an `assign` finding.
    """
    result_type = to_arrow_type(DataType.fromDDL(FINDINGS_SCHEMA))

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_with_assignment_starts(*result) for result in _scan_texts(texts, model)],
            result_type,
        )

    return map_texts(scan_batch, FINDINGS_SCHEMA, text)


def redact_secrets(text: ColumnOrName, model: SecretModel) -> Column:
    """Replace each merged secret span with `PLACEHOLDER`, leaving other text and nulls unchanged."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        scanned = _scan_texts(texts, model)
        redacted = [
            _redact_text(original, findings) if findings else None
            for original, findings in scanned
        ]
        return pa.array(redacted, pa.string())

    return coalesce(map_texts(redact_batch, "string", text), as_column(text))


def fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that calibrate logits, using Platt's label smoothing."""
    positives = labels.sum()
    negatives = (1 - labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.stack([logits, np.ones_like(logits)], axis=1)
    params = np.zeros(2)
    for _ in range(50):
        probabilities = sigmoid(inputs @ params)
        hessian = inputs.T * (
            probabilities * (1 - probabilities)
        ) @ inputs + 1e-6 * np.eye(2)
        params += np.linalg.solve(hessian, inputs.T @ (targets - probabilities))
    return params


def compute_recall_threshold(secret_probabilities: np.ndarray, recall: float) -> float:
    """Return the highest threshold that achieves the target `recall`, capped at 0.5."""
    required_count = int(np.ceil(recall * len(secret_probabilities)))
    return float(np.sort(secret_probabilities)[::-1][:required_count].min(initial=0.5))


def _extract_labels(rows: list) -> np.ndarray:
    return np.array([row.is_secret for row in rows], np.float32)


def _scan_texts(
    texts: pa.Array, model: SecretModel
) -> Iterator[tuple[str, list[tuple]]]:
    prefiltered = pc.if_else(
        pc.match_substring_regex(texts, PREFILTER_PATTERN), texts, ""
    ).to_pylist()
    spans_by_text = [find_spans(text) if text else [] for text in prefiltered]
    model_inputs = [
        (text, *span[1:])
        for text, spans in zip(prefiltered, spans_by_text)
        for span in spans
    ]
    probabilities = iter(model.probabilities(model_inputs))
    for text, spans in zip(prefiltered, spans_by_text):
        scored = [(*span, next(probabilities)) for span in spans]
        yield text, [
            finding
            for finding in scored
            if finding[-1] >= model.thresholds.get(finding[0], 0)
        ]


def _with_assignment_starts(text: str, findings: list[tuple]) -> list[tuple]:
    starts = find_assignment_starts(text) if findings else {}
    return [(*finding, starts.get(finding[:3], finding[1])) for finding in findings]


def _redact_text(text: str, findings: list[tuple]) -> str:
    segments, redacted_end = [], None
    for _, start, end, _ in findings:
        if redacted_end is None or start > redacted_end:
            segments.append(text[redacted_end:start])
        redacted_end = max(redacted_end or 0, end)
    return PLACEHOLDER.join([*segments, text[redacted_end:]])
