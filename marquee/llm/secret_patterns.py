"""Regex detection of definite and candidate secret spans in text."""

import re
from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple


class Span(NamedTuple):
    kind: str
    start: int
    end: int


# Maps each kind to (regex whose last group captures the secret, minimum secret length).
DEFINITE_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
CANDIDATE_PATTERNS = {
    "named": (
        r"""(?i:(?:pass(?:word|wd|phrase)?|pwd|secret|token|key|auth|credentials?)["']? *[:=]>? *"""
        r"""["']?|(?:bearer|basic) +)([!#-&(-+\--:<-~]+)""",
        6,
    ),
    "login": (r"://[^\s:/@]+:([^\s/@]+)@", 4),
    "opaque": (r"([\w+/-][\w+/.-]{14,}[\w+/-]=*)", 16),
}
SECRET_KINDS = (*DEFINITE_PATTERNS, *CANDIDATE_PATTERNS)
# Opaque strings must contain a digit or a non-initial uppercase letter, to exclude long plain words.
_NON_WORD_PATTERN = r"[0-9]|.[A-Z]"
# Matches every text that contains a span. RE2 evaluates this much faster than Python finds spans.
PREFILTER_PATTERN = "|".join(
    [
        pattern
        for kind, (pattern, _) in (DEFINITE_PATTERNS | CANDIDATE_PATTERNS).items()
        if kind != "opaque"
    ]
    + [r"[\w+/.-]{7}[0-9A-Z]|(?:[0-9]|[\w+/.-][A-Z])[\w+/.-]{7}"]
)


def find_spans(text: str) -> list[Span]:
    """Return all definite spans plus candidates not contained in one, sorted by start and kind.

    Matches are leftmost and non-overlapping within a kind. Those below the minimum length are skipped.
    """
    definite = sorted(_match_patterns(text, DEFINITE_PATTERNS), key=_span_sort_key)
    starts = [span.start for span in definite]
    running_max_ends = list(accumulate((span.end for span in definite), max, initial=0))
    candidates = [
        span
        for span in _match_patterns(text, CANDIDATE_PATTERNS)
        if running_max_ends[bisect_right(starts, span.start)] < span.end
        and (
            span.kind != "opaque"
            or re.search(_NON_WORD_PATTERN, text[span.start : span.end])
        )
    ]
    return sorted(definite + candidates, key=_span_sort_key)


def find_assignment_starts(text: str) -> dict[Span, int]:
    """Map each `assign` value span to the start offset of the name it is assigned to."""
    matches = re.finditer(DEFINITE_PATTERNS["assign"][0], text, re.ASCII)
    return {Span("assign", *match.span(1)): match.start() for match in matches}


def _match_patterns(text: str, patterns: dict[str, tuple[str, int]]) -> list[Span]:
    return [
        Span(kind, *match.span(1))
        for kind, (pattern, min_length) in patterns.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]


def _span_sort_key(span: Span) -> tuple[int, int]:
    return span.start, SECRET_KINDS.index(span.kind)
