"""Sparse logistic regression over words and word prefixes, which acts as a learned lexicon."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marquee.llm.arrays import sigmoid, parent_row_indices, get_string_buffers
from marquee.llm.texts import WordHashes, split_words

# Prefixes of these byte lengths capture the stem a word shares with its inflections and compounds.
_STEM_BYTE_LENGTHS = range(4, 10)
# Added to each text's word count so that one word cannot dominate the score of a very short text.
_LENGTH_PRIOR = 30
_PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_MAX_ITERATIONS = 3000


class Occurrences(NamedTuple):
    """One entry per feature occurrence, plus each text's length normalization factor (`worth`)."""

    texts: np.ndarray
    features: np.ndarray
    worth: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Occurrences":
        data, offsets = get_string_buffers(texts)
        buffers = map(
            pa.py_buffer, (offsets, data.tobytes().translate(_PUNCTUATION_TO_SPACES))
        )
        words, counts = split_words(
            pa.LargeStringArray.from_buffers(len(texts), *buffers)
        )
        hashes = WordHashes(words)
        text_indices = parent_row_indices(counts)
        return cls(
            np.concatenate(
                [
                    text_indices,
                    *(
                        text_indices[hashes.sizes >= size]
                        for size in _STEM_BYTE_LENGTHS
                    ),
                ]
            ),
            np.concatenate(
                [hashes.whole(), *map(hashes.beginnings, _STEM_BYTE_LENGTHS)]
            ).view(np.int64),
            1 / np.sqrt(counts + _LENGTH_PRIOR),
        )

    def among(self, vocabulary: np.ndarray) -> "Occurrences":
        """Filter to the features in `vocabulary`, replacing each with its index in that array."""
        indices = (
            pc.index_in(self.features, pa.array(vocabulary)).fill_null(-1).to_numpy()
        )
        return self._replace(
            texts=self.texts[indices >= 0], features=indices[indices >= 0]
        )

    def counted(self) -> pa.Table:
        """Return one row per `text` and `feature`, with the length-normalized count as `value`."""
        table = pa.table(
            {"text": self.texts, "feature": self.features.astype(np.int64)}
        )
        table = table.group_by(table.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        values = table["count_all"].to_numpy() * self.worth[table["text"].to_numpy()]
        return table.select(["text", "feature"]).append_column(
            "value", pa.array(values)
        )


class Lexicon(NamedTuple):
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        occurrences = Occurrences.of(texts).among(self.features)
        weighted_sums = np.bincount(
            occurrences.texts, self.weights[occurrences.features], len(texts)
        )
        return sigmoid(self.bias + weighted_sums * occurrences.worth)


def fit_lexicon(
    entries: pa.Table, labels: np.ndarray, sample_weights: np.ndarray, penalty: float
) -> Lexicon:
    """Fit a logistic regression with non-negative weights and an L1 `penalty`.

    `entries` has columns `text` (an index into `labels`), `feature` and `value`. Greedy coordinate
    descent updates the weight with the steepest gradient at each step, so a stem is selected before
    the words that it covers.
    """
    entries = entries.sort_by([("feature", "ascending"), ("text", "ascending")])
    text_indices = entries["text"].to_numpy()
    values = entries["value"].to_numpy()
    features, starts = np.unique(entries["feature"].to_numpy(), return_index=True)
    ends = [*starts[1:], len(text_indices)]
    weights = np.zeros(len(features))
    bias = np.log(
        (sample_weights @ labels + 0.1) / (sample_weights @ (1 - labels) + 0.9)
    )
    weighted_sums = np.zeros(len(labels))
    for _ in range(_MAX_ITERATIONS if len(features) else 0):
        probs = sigmoid(bias + weighted_sums)
        residuals = sample_weights * (labels - probs)
        variances = sample_weights * probs * (1 - probs)
        bias_step = np.clip(residuals.sum() / (variances.sum() + 1e-9), -1, 1)
        bias = bias + bias_step
        residuals = residuals - bias_step * variances
        gradients = np.add.reduceat(residuals[text_indices] * values, starts) - penalty
        gradients[(weights == 0) & (gradients < 0)] = 0
        steepest = np.abs(gradients).argmax()
        if abs(gradients[steepest]) < 0.1 * penalty:
            break
        rows = slice(starts[steepest], ends[steepest])
        newton_step = gradients[steepest] / (
            variances[text_indices[rows]] @ values[rows] ** 2 + 1e-9
        )
        # Clip the Newton step, which overshoots when the classes are nearly separable.
        max_step = 1 / values[rows].mean()
        step = np.clip(newton_step, -min(weights[steepest], max_step), max_step)
        weights[steepest] += step
        weighted_sums[text_indices[rows]] += step * values[rows]
    return Lexicon(features[weights > 0], weights[weights > 0], float(bias))
