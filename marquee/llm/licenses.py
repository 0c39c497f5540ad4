"""Detect license notices using conditional compression and verify them by word alignment.

Each block of text around a license keyword is compressed once without a dictionary and once with
each template as a raw Zstandard dictionary. A template contained in the block saves about as many
bytes as it does when compressing itself. Templates are then aligned with the block in descending
order of bytes saved to get the exact differences. A short template can save nothing by chance, so
templates are only pruned on word overlap, never on compression savings.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from difflib import Match, SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from marquee.functions.columns import ColumnOrName
from marquee.llm.license_templates import TEMPLATES, LicenseTemplate
from marquee.llm.texts import map_texts

FINDINGS_SCHEMA = """array<struct<license: string, start: long, end: long, verdict: string,
    saved_bytes: int, similarity: double, missing: array<string>, added: array<string>>>"""
LICENSE_CUE_PATTERN = (
    r"(?i)licen[cs]|copyright|rights\s+reserved|permission|redistribut|public\s+domain"
    r"|creative\s+commons|\bcc[ -]by|\bcc0|gpl"
)

# Split letters from digits so "GPLv3" and "GPL v3" tokenize identically; "2.0" is a single token.
_WORD_PATTERN = re.compile(r"[^\W\d_]+?(?=[vV]\d)|[^\W\d_]+|\d+(?:\.\d+)*")
# Words that are optional in a license name, indicate a different license, or negate a clause.
_OPTIONAL_WORDS = {"the", "gnu", "v", "version"}
_QUALIFIERS = {"affero", "lesser", "library", "nc", "nd", "sa"}
_QUALIFIERS |= {"noderivatives", "noncommercial", "sharealike"}
_NEGATIONS = {"except", "never", "no", "non", "not", "without"}
_CONTEXT_CHARS = 400
_MAX_CACHED_BLOCKS = 5000
_MIN_WINDOW_BYTES = 1 << 12
# Zstandard does not search for matches in the trailing bytes of a dictionary or block.
_PADDING = bytes(range(1, 17))


class _Notice(NamedTuple):
    """A license match. `start` and `end` are word offsets in a block, later mapped to code points."""

    license: str
    start: int
    end: int
    verdict: str
    saved_bytes: int
    similarity: float
    missing: list[str]
    added: list[str]

    def agreement(self) -> int:
        return self.end - self.start - 2 * len(self.added) - len(self.missing)


def find_licenses(
    text: ColumnOrName,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    cues: str = LICENSE_CUE_PATTERN,
    min_similarity: float = 0.75,
) -> Column:
    """Return each text's license notices in order as `FINDINGS_SCHEMA`, with code point spans.

    Matching ignores case, punctuation, line breaks and comment markers. `missing` and `added` list
    the words that differ from the template. The `verdict` is "exact" if there are none, "altered"
    if any is a negation, and "reworded" otherwise. A notice with a different license name or
    version does not match. Overlapping matches are resolved by word agreement score, with ties
    broken by bytes saved. Only text near a match of the `cues` regex is scanned.

    Null and empty texts have no notices. As a column expression, this treats rows independently.
    """
    result_type = to_arrow_type(DataType.fromDDL(FINDINGS_SCHEMA))
    scanner = _LicenseScanner(templates, cues, min_similarity)

    def scan_batch(texts: pa.Array) -> pa.Array:
        candidates = pc.if_else(pc.match_substring_regex(texts, cues), texts, "")
        return pa.array(
            [list(scanner.notices(text)) for text in candidates.to_pylist()],
            result_type,
        )

    return map_texts(scan_batch, FINDINGS_SCHEMA, text)


def _words(text: str) -> list[str]:
    return [
        word.lower().replace("licenc", "licens") for word in _WORD_PATTERN.findall(text)
    ]


def _build_compressor(dictionary: bytes, window_size: int) -> zstandard.ZstdCompressor:
    raw_dict = zstandard.ZstdCompressionDict(dictionary, zstandard.DICT_TYPE_RAWCONTENT)
    # Shorter matches occur by chance and would mask the savings from a short template.
    params = zstandard.ZstdCompressionParameters.from_level(
        5, source_size=window_size, min_match=6
    )
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=params)


class _DictionaryCompressor:
    """Dictionary compressor for any window size. Only the minimum-window compressor is cached."""

    def __init__(self, content: bytes):
        self._content = content
        self._usual = _build_compressor(content, _MIN_WINDOW_BYTES)

    def compress(self, block: bytes, window_size: int) -> bytes:
        if window_size <= _MIN_WINDOW_BYTES:
            return self._usual.compress(block)
        return _build_compressor(self._content, window_size).compress(block)


class _CompiledTemplate:
    """A license template prepared as a compression dictionary and tokenized for alignment."""

    def __init__(self, template: LicenseTemplate):
        self._license = template.license
        self.words = _words(template.wording)
        self._name = set(_words(template.name)) - _OPTIONAL_WORDS
        self._needed = self._name.intersection(self.words)
        self._counts = Counter(self.words)
        encoded = f" {' '.join(self.words)} ".encode()
        self.compress = _DictionaryCompressor(encoded + bytes(len(_PADDING))).compress
        self.dictionary_bytes = len(encoded) + len(_PADDING)

    def can_match(self, word_counts: Counter[str], min_similarity: float) -> bool:
        """Return whether the words in `word_counts` could match the template if ideally ordered."""
        if not word_counts.keys() >= self._needed:
            return False
        overlap = (self._counts & word_counts).total()
        return (
            overlap > 0 and 2 * overlap / (len(self.words) + overlap) >= min_similarity
        )

    def confirm(
        self, words: list[str], saved_bytes: int, min_similarity: float
    ) -> _Notice | None:
        runs = self._alignment(words)
        if not runs:
            return None
        start, end = runs[0].b, runs[-1].b + runs[-1].size
        template_indices = {
            run.a + offset for run in runs for offset in range(run.size)
        }
        text_indices = {run.b + offset for run in runs for offset in range(run.size)}
        missing = [
            word for i, word in enumerate(self.words) if i not in template_indices
        ]
        added = [words[i] for i in range(start, end) if i not in text_indices]
        similarity = 2 * len(template_indices) / (len(self.words) + end - start)
        if (
            similarity < min_similarity
            or self._name & {*missing}
            or _QUALIFIERS & {*added}
        ):
            return None
        diff_words = {*missing, *added}
        verdict = (
            "altered"
            if diff_words & _NEGATIONS
            else "reworded" if diff_words else "exact"
        )
        return _Notice(
            self._license, start, end, verdict, saved_bytes, similarity, missing, added
        )

    def _alignment(self, words: list[str]) -> list[Match]:
        """Return the best-scoring span of matching runs (+3 per matched word, -1 per gap word)."""
        matcher = SequenceMatcher(None, self.words, words, autojunk=False)
        best_runs, best_score, runs, score = [], 0, [], 0
        for run in matcher.get_matching_blocks()[:-1]:
            score -= run.b - runs[-1].b - runs[-1].size if runs else 0
            if score < 0:
                runs, score = [], 0
            runs, score = [*runs, run], score + 3 * run.size
            if score > best_score:
                best_runs, best_score = runs, score
        return best_runs


class _LicenseScanner:
    def __init__(
        self, templates: Sequence[LicenseTemplate], cues: str, min_similarity: float
    ):
        self._templates = templates
        self._cues = re.compile(cues)
        self._similarity = min_similarity
        self._longest = 2 * max(len(_words(template.wording)) for template in templates)
        # Compressors are not serializable, so each task builds its own lazily.
        self._wordings: list[_CompiledTemplate] = []
        self._recent: dict[str, _Notice | None] = {}

    def notices(self, text: str) -> Iterator[_Notice]:
        for start, end in self._blocks(text):
            block = text[start:end]
            spans = [match.span() for match in _WORD_PATTERN.finditer(block)]
            for notice in self._in_block(_words(block)):
                first_span = spans[notice.start]
                last_span = spans[notice.end - 1]
                yield notice._replace(
                    start=start + first_span[0], end=start + last_span[1]
                )

    def _blocks(self, text: str) -> list[list[int]]:
        blocks: list[list[int]] = []
        for cue in self._cues.finditer(text):
            start = max(cue.start() - _CONTEXT_CHARS, 0)
            end = cue.end() + _CONTEXT_CHARS
            if blocks and start <= blocks[-1][1]:
                blocks[-1][1] = end
            else:
                blocks.append([start, end])
        return blocks

    def _in_block(self, words: list[str]) -> Iterator[_Notice]:
        """Scan a block in sliding windows whose overlap exceeds the maximum notice length."""
        start = 0
        while start < len(words):
            end = start + 3 * self._longest
            cutoff = len(words) if end >= len(words) else end - self._longest
            notices = [
                match
                for match in self._in_window(words, start, end)
                if match.start < cutoff
            ]
            yield from notices
            start = max([cutoff, *(notice.end for notice in notices)])

    def _in_window(self, words: list[str], start: int, end: int) -> list[_Notice]:
        """Find the best notice in a window, then repeat on the ranges before and after it."""
        notices, pending = [], [(start, end)]
        while pending:
            start, end = pending.pop()
            if best := self._best(words[start:end]):
                notices.append(
                    best._replace(start=start + best.start, end=start + best.end)
                )
                pending += [(start, notices[-1].start), (notices[-1].end, end)]
        return sorted(notices, key=lambda notice: notice.start)

    def _best(self, words: list[str]) -> _Notice | None:
        block = f" {' '.join(words)} "
        if block not in self._recent:
            if len(self._recent) >= _MAX_CACHED_BLOCKS:
                self._recent.clear()
            ranked = self._ranked(block.encode() + _PADDING, Counter(words))
            matches = (
                template.confirm(words, saved, self._similarity)
                for saved, template in ranked
            )
            self._recent[block] = max(
                filter(None, matches), key=_Notice.agreement, default=None
            )
        return self._recent[block]

    def _ranked(
        self, block: bytes, word_counts: Counter[str]
    ) -> list[tuple[int, _CompiledTemplate]]:
        """Return the templates with enough word overlap, in descending order of bytes saved."""
        self._wordings = self._wordings or [
            _CompiledTemplate(template) for template in self._templates
        ]
        candidates = [
            t for t in self._wordings if t.can_match(word_counts, self._similarity)
        ]
        # The window must reach from the end of the block back to the start of every dictionary.
        window_size = len(block) + max(
            (t.dictionary_bytes for t in candidates), default=0
        )
        baseline_size = len(_DictionaryCompressor(b"").compress(block, window_size))
        savings = (
            (baseline_size - len(t.compress(block, window_size)), t) for t in candidates
        )
        return sorted(savings, key=lambda pair: -pair[0])
