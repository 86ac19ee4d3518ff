"""Detect credentials in text by known token patterns and by assignments to sensitive names."""

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm import frames, tasks
from tillcast.llm.assignments import Constant, find_assignments

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "literal")

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_TOKEN_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{12,}"),
    "hex": re.compile("[0-9a-f]{32,}"),
}
# Every supported assignment syntax contains one of these markers; most prose contains none.
_ASSIGNMENT_MARKERS = ("=", ":", "</", "(", "define", "ENV", "ARG")
_PREFILTER_PATTERN = "|".join(
    [
        *map(re.escape, _ASSIGNMENT_MARKERS),
        *(s.pattern for s in _TOKEN_PATTERNS.values()),
    ]
)
_MIN_ASSIGNED_LENGTH = 8
# Prose rarely has this many distinct characters, but a base64-encoded key does.
_ENCODED_ALPHABET = 60

# Name suffixes, keyed by how strongly they indicate a credential.
_SENSITIVE_SUFFIXES = {
    1.0: "password passwd passphrase secret apikey privatekey secretkey accesskey credentials?",
    0.9: "pwd pass token signingkey encryptionkey masterkey licen[sc]ekey authorization",
    0.7: "auth bearer salt dsn connectionstring",
    0.5: "key",
}
# Trailing words that don't affect a name's sensitivity.
_NEUTRAL_SUFFIXES = (
    "value|string|str|text|b64|base64|hex|prod|production|dev|live|[0-9]+"
)
# Placeholder values. The first pattern matches anywhere in a value, the second only at its start.
_LAST_PLACEHOLDER_WORD = re.compile(
    r".*(example|change_?-?me|placeholder|redacted|dummy|\byour[_ -])",
    re.IGNORECASE | re.DOTALL,
)
_PLACEHOLDER = re.compile(
    r"your[_ -]|\{\{|(todo|none|null|true|false|<.*>|%\w+%|\$[A-Z_]+)$", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")
_CHARACTER_CLASSES = (
    str.islower,
    str.isupper,
    str.isdigit,
    lambda char: not char.isalnum(),
)
_SPANS_SCHEMA = (
    "spans ARRAY<STRUCT<kind: STRING, start: BIGINT, `end`: BIGINT, score: DOUBLE>>"
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float = 1.0


def find_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add ``spans``: ``kind``, ``start``, ``end`` in code points and ``score``, ordered by start.

    Three kinds are regex matches and score 1: ``assign`` (a keyword like "token" set to 8 or more
    characters), ``access`` (a cloud access key) and ``hex`` (32 or more hexadecimal digits).

    The ``literal`` kind comes from parsing the text with :mod:`~tillcast.llm.assignments`. Its
    score is the highest sensitivity of any name it is assigned to, directly or through other
    constants, times the likelihood that the constant-folded value is a credential. Literals
    scoring at least ``min_score`` are reported unless a regex match already covers them.

    Null and empty texts have no spans. Each row is scanned independently, in linear time.
    An existing ``spans`` column is overwritten; all other columns are preserved.
    """
    text = F.make_valid_utf8(frames.text())
    return tasks.add_columns(
        docs, partial(_scan_block, min_score), [text], _SPANS_SCHEMA
    )


def mask_secrets(docs: DataFrame, mask: str = "<SECRET>", **options) -> DataFrame:
    """Replace the spans from :func:`find_secrets` with ``mask``, merging overlaps first."""
    masked_text = frames.replace_spans(
        F.col("text"), F.col("spans"), lambda span: F.lit(mask)
    )

    def add_merged_spans(df: DataFrame) -> DataFrame:
        spans_df = find_secrets(df, **options)
        return tasks.add_columns(
            spans_df, _merge_block, [F.col("spans")], f"spans {frames.SPANS_TYPE}"
        )

    return frames.rewrite_text(docs, add_merged_spans, masked_text)


def scan(text: str, min_score: float = 0.5) -> list[Span]:
    """Return the secret spans in a single text; see :func:`find_secrets`."""
    spans = list(_pattern_spans(text))
    if any(marker in text for marker in _ASSIGNMENT_MARKERS):
        covered = bytearray(len(text) + 1)
        for span in spans:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
        next_uncovered = -1
        for span in sorted(
            _literal_spans(text, min_score), key=lambda span: span.start
        ):
            if next_uncovered < span.start:
                next_uncovered = covered.find(0, span.start)
            if next_uncovered < span.end:
                spans.append(span)
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _scan_block(min_score: float, strings: pa.Array) -> tasks.Columns:
    """Prefilter the block in one regex pass, then scan only the texts that could have a span."""
    rows = zip(
        strings, pc.match_substring_regex(strings, _PREFILTER_PATTERN).to_pylist()
    )
    return {
        "spans": [
            scan(text.as_py(), min_score) if is_candidate else []
            for text, is_candidate in rows
        ]
    }


def _merge_block(lists: pa.Array) -> tasks.Columns:
    def merge_overlaps(spans: list[dict]) -> list[tuple[int, int]]:
        merged: list[tuple[int, int]] = []
        for span in spans:
            start, end = span["start"], span["end"]
            if merged and start < merged[-1][1]:
                start = merged[-1][0]
                end = max(merged.pop()[1], end)
            merged.append((start, end))
        return merged

    return {"spans": [merge_overlaps(spans) for spans in lists.to_pylist()]}


def _pattern_spans(text: str) -> Iterator[Span]:
    for match in _ASSIGNMENT_PATTERN.finditer(text):
        if len(match[2]) >= _MIN_ASSIGNED_LENGTH:
            yield Span("assign", *match.span())
    for kind, pattern in _TOKEN_PATTERNS.items():
        yield from (Span(kind, *match.span()) for match in pattern.finditer(text))


def _literal_spans(text: str, min_score: float) -> Iterator[Span]:
    """Propagate each assignment's score to the literals that make up its value."""
    scored_values = [
        (sensitivity * _credential_likelihood(value), value)
        for name, value in find_assignments(text)
        if (sensitivity := _name_sensitivity(name))
    ]
    best_scores: dict[tuple[int, int], float] = {}
    visited: set[Constant] = set()
    for score, value in sorted(scored_values, key=lambda pair: -pair[0]):
        stack = [value] if score >= min_score else []
        while stack:
            if (constant := stack.pop()) not in visited:
                visited.add(constant)
                stack += constant.parts
                if constant.span:
                    best_scores.setdefault(constant.span, score)
    for span in _placeholders(text, sorted(best_scores)):
        del best_scores[span]
    return (
        Span("literal", *span, round(score, 3)) for span, score in best_scores.items()
    )


def _placeholders(
    text: str, spans: Iterable[tuple[int, int]]
) -> Iterator[tuple[int, int]]:
    """Yield the placeholders among sorted spans. The keyword search is cached per end offset."""
    last_keyword_by_end: dict[int, int] = {}
    for start, end in spans:
        if end not in last_keyword_by_end:
            match = _LAST_PLACEHOLDER_WORD.match(text, start, end)
            last_keyword_by_end[end] = match.start(1) if match else -1
        if last_keyword_by_end[end] >= start or _PLACEHOLDER.match(text, start, end):
            yield start, end


@lru_cache(1 << 14)
def _name_sensitivity(name: str) -> float:
    """Score a name by its suffix, so ``db_password`` is sensitive but ``password_file`` is not."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    while len(words) > 1 and re.fullmatch(_NEUTRAL_SUFFIXES, words[-1]):
        words.pop()
    suffixes = {"".join(words[-count:]) for count in (1, 2)}
    for weight, patterns in _SENSITIVE_SUFFIXES.items():
        if any(re.fullmatch(patterns.replace(" ", "|"), suffix) for suffix in suffixes):
            return weight
    return 0.0


def _credential_likelihood(value: Constant) -> float:
    """Score a value from 0 to 1, rewarding length and character variety and penalising prose."""
    if value.length < 6 or len(value.alphabet) < 4:
        return 0.0
    characters = frozenset(value.alphabet) - {" "}
    num_classes = sum(
        any(map(predicate, characters)) for predicate in _CHARACTER_CLASSES
    )
    strength = min(1.0, 0.15 * num_classes + 0.3 * min(value.length, 20) / 10)
    is_sentence = " " in value.alphabet and len(value.alphabet) < _ENCODED_ALPHABET
    return strength * (0.45 if is_sentence else 1.0)
