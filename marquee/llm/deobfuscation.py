"""Reverses leetspeak, spacing and repetition with a noisy channel and a character language model.

Each span of text that looks obfuscated is expanded into a lattice of candidate replacements for
each run of characters. Viterbi decoding finds the path with the lowest combined channel and
language model cost. All other text has a single-path lattice and passes through unchanged.
"""

import re
import string
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import ColumnOrName
from marquee.llm.arrays import positions_within_rows, get_string_buffers
from marquee.llm.texts import Batches, map_slices, map_texts, whole_text

# The letters that each digit or symbol can represent, and the fillers that can be inserted in a word.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
FILLER_CHARS = " .,-_*~/"

# Channel costs in nats. Spacing tends to recur throughout a span, so its gaps share a single cost.
_LEET_COST = 2.0
_REPETITION_COST = 1.5
_SPACING_COST = 3.0
# Without other evidence of obfuscation, a double letter is usually just the correct spelling.
_DOUBLING_COST = 6.0

# The model predicts each symbol from the previous three in its word. Symbol 0 is a word boundary,
# 1 is any digit, 2 to 27 are a to z, and the last four are shared by all other letters.
_NGRAM_ORDER = 4
_NUM_SYMBOLS = 32
_NUM_NGRAMS = _NUM_SYMBOLS**_NGRAM_ORDER
_NUM_CONTEXTS = _NUM_NGRAMS // _NUM_SYMBOLS
_BYTE_TO_SYMBOL = bytes(
    [1 if chr(byte).isdigit() else 0 for byte in range(ord("a"))]
    + [2 + letter for letter in range(26)]
    + [0] * (127 - ord("z"))
    + [28 + byte % 4 for byte in range(128)]
)
_UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))

_SIGN, _FILLER = (
    f"[{re.escape(''.join(chars))}]"
    for chars in (LEET_SUBSTITUTIONS, FILLER_CHARS.strip())
)
_SINGLE_CHAR_PATTERN = rf"(?:\pL|{_SIGN})"
_OBFUSCATION_PATTERN = "|".join(
    [f"[a-z]{_FILLER}*{_SIGN}", f"{_SIGN}{_FILLER}*[a-z]", f"[a-z]{_FILLER}+[a-z]"]
    + [letter * 3 for letter in string.ascii_lowercase]
)
_DOUBLE_LETTER_PATTERN = "|".join(letter * 2 for letter in string.ascii_lowercase)
_CANDIDATE_SPAN_PATTERN = rf"\s{_SINGLE_CHAR_PATTERN}(?: +{_SINGLE_CHAR_PATTERN}){{2,}}[.,!?]*\s|\S*(?:{_OBFUSCATION_PATTERN}|{_DOUBLE_LETTER_PATTERN})\S*"
_SPAN_MARKER = "\0"
_MAX_CACHED_CHARS = 2_000_000


def train_character_model(docs: DataFrame) -> Broadcast:
    """Count the character 4-grams in the `text` column and broadcast their smoothed costs.

    The model is 4 MB regardless of corpus size. With an empty corpus, all symbols cost the same.
    """

    def count_ngrams(batches: Batches) -> Batches:
        counts = np.zeros(_NUM_NGRAMS, np.int64)
        for batch in batches:
            counts += np.bincount(_extract_ngrams(batch["text"]), minlength=_NUM_NGRAMS)
        observed = np.flatnonzero(counts)
        yield pa.record_batch({"gram": observed, "count": counts[observed]})

    texts = docs.select(whole_text("text").alias("text"))
    partial_counts = map_slices(texts, count_ngrams, "gram long, count long")
    totals = partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    counts = np.bincount(
        totals["gram"].to_numpy(), totals["count"].to_numpy(), _NUM_NGRAMS
    )
    return docs.sparkSession.sparkContext.broadcast(_compute_smoothed_costs(counts))


def restore_text(text: ColumnOrName, character_model: Broadcast) -> Column:
    """Return the full text, lowercased and deobfuscated. Null becomes an empty string."""
    return map_texts(TextRestorer(character_model).restore, "string", text)


class TextRestorer:
    """Deobfuscates texts within a task and caches the decoded spans."""

    def __init__(self, character_model: Broadcast):
        self._model = character_model
        self._decoded: dict[str, str] = {}
        self._room = _MAX_CACHED_CHARS

    def restore(self, texts: pa.Array) -> pa.Array:
        normalized = _pad_with_spaces(
            pc.replace_substring(pc.utf8_lower(texts), _SPAN_MARKER, " ")
        )
        marked = pc.replace_substring_regex(
            normalized, _CANDIDATE_SPAN_PATTERN, rf"{_SPAN_MARKER}\0{_SPAN_MARKER}"
        )
        segments = pc.split_pattern(marked, _SPAN_MARKER)
        is_span = pa.array(
            positions_within_rows(pc.list_value_length(segments).to_numpy()) % 2 == 1
        )
        spans = segments.values.filter(is_span).dictionary_encode()
        decoded = pa.array(map(self._decode, spans.dictionary.to_pylist()), pa.string())
        restored = pc.replace_with_mask(
            segments.values, is_span, decoded.take(spans.indices)
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(segments.offsets, restored), ""
        )
        return pc.binary_slice(joined.view(pa.binary()), 1, -1).view(pa.string())

    def _decode(self, span: str) -> str:
        if span in self._decoded:
            return self._decoded[span]
        decoded = viterbi_decode(build_lattice(span), memoryview(self._model.value))
        self._room -= len(span)
        if self._room > 0:
            self._decoded[span] = decoded
        return decoded


def build_lattice(span: str) -> list[dict[str, float]]:
    """Return the candidates and their channel costs for each character run in a lowercase span."""
    runs = [(char, len(list(group))) for char, group in groupby(span)]
    num_gaps = sum(char in FILLER_CHARS for char, _ in runs[1:-1])
    looks_plain = not re.search(_OBFUSCATION_PATTERN, span)
    lattice = []
    for index, (char, run_length) in enumerate(runs):
        candidates = {char * run_length: 0.0}
        leet_cost = _LEET_COST if char in LEET_SUBSTITUTIONS else 0.0
        is_plain_double = looks_plain and run_length == 2 and char.isalpha()
        repetition_cost = _DOUBLING_COST if is_plain_double else _REPETITION_COST
        for letter in char if char.isalpha() else LEET_SUBSTITUTIONS.get(char, ""):
            for length in (1, 2)[:run_length]:
                candidates.setdefault(
                    letter * length, leet_cost + repetition_cost * (length < run_length)
                )
        if char in FILLER_CHARS and 0 < index < len(runs) - 1:
            candidates[""] = _SPACING_COST / num_gaps
        lattice.append(candidates)
    return lattice


def viterbi_decode(lattice: list[dict[str, float]], costs: memoryview) -> str:
    """Return the lowest-cost path through a lattice, merging paths with the same model context."""
    states: dict[int, tuple[float, tuple]] = {0: (0.0, ())}
    for candidates in [*lattice, {" ": 0.0}]:
        next_states: dict[int, tuple[float, tuple]] = {}
        for candidate, channel_cost in candidates.items():
            symbols = _encode_symbols(candidate.encode())
            for context, (cost, path) in states.items():
                cost += channel_cost
                for symbol in symbols:
                    ngram = context * _NUM_SYMBOLS + symbol
                    cost += costs[ngram]
                    context = ngram % _NUM_CONTEXTS if symbol else 0
                if context not in next_states or cost < next_states[context][0]:
                    next_states[context] = cost, (path, candidate)
        states = next_states
    (path, _), backtrace = states[0][1], []
    while path:
        path, candidate = path
        backtrace.append(candidate)
    return "".join(reversed(backtrace))


def _pad_with_spaces(texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")


def _encode_symbols(text: bytes) -> bytes:
    return text.translate(_BYTE_TO_SYMBOL, _UTF8_LEAD_BYTES)


def _extract_ngrams(texts: pa.Array) -> np.ndarray:
    data, _ = get_string_buffers(_pad_with_spaces(pc.utf8_lower(texts)))
    symbols = np.frombuffer(_encode_symbols(data.tobytes()), np.uint8)
    ngrams = symbols.astype(np.int32)
    in_word = np.ones(len(symbols), bool)
    for lag in range(1, _NGRAM_ORDER):
        previous = np.roll(symbols, lag)
        in_word &= previous != 0
        ngrams += (previous * in_word).astype(np.int32) * _NUM_SYMBOLS**lag
    return ngrams


def _compute_smoothed_costs(counts: np.ndarray) -> np.ndarray:
    """Compute negative log probabilities with Witten-Bell interpolation, from low order to high."""
    # Consecutive word boundaries represent a run of spaces and punctuation, which has zero cost.
    counts[0] = 0
    probs = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
    for order in range(1, _NGRAM_ORDER + 1):
        order_counts = counts.reshape(-1, *[_NUM_SYMBOLS] * order).sum(axis=0)
        num_distinct = np.maximum(
            np.count_nonzero(order_counts, axis=-1, keepdims=True), 1
        )
        probs = (order_counts + num_distinct * probs) / (
            order_counts.sum(axis=-1, keepdims=True) + num_distinct
        )
    costs = -np.log(probs).astype(np.float32).ravel()
    costs[0] = 0
    return costs
