"""Detect secrets in text using regex patterns and entropy.

Three patterns match credential assignments, access key ids and long hexadecimal strings. In addition, every long run
of characters from a key alphabet is a candidate. A candidate is reported if the Shannon entropy of any sliding window
reaches the threshold of its character class, unless it is allow-listed. The scan is a single pass with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskloom.llm.documents import text_or_empty
from riskloom.llm.kernels import decode_texts, chunked_udf


@dataclass(frozen=True)
class Pattern:
    """A regex rule that reports capture group ``group`` of each match if it has at least ``min_length`` characters.

    ``hint`` is an RE2 prefilter that must match every text containing such a secret; other texts are skipped.
    """

    kind: str
    expression: str
    group: int
    min_length: int
    hint: str


@dataclass(frozen=True)
class CharacterClass:
    """A key alphabet, the character types that a candidate must contain, and its entropy threshold in bits."""

    kind: str
    alphabet: str
    mixes: tuple[str, ...]
    window: int
    min_entropy: float


PATTERNS = (
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
        hint=r"""[:=] *["']?[A-Za-z0-9+/_.=-]{8}""",
    ),
    Pattern("access", r"AKIA[A-Z0-9]+", group=0, min_length=16, hint="AKIA"),
    Pattern("hex", r"[0-9a-f]{32,}", group=0, min_length=32, hint="[0-9a-f]{32}"),
)

CHARACTER_CLASSES = (
    CharacterClass(
        "entropy_base64",
        "[A-Za-z0-9+/_-]",
        ("[A-Z]", "[a-z]"),
        window=20,
        min_entropy=3.8,
    ),
    CharacterClass(
        "entropy_hex", "[0-9A-Fa-f]", ("[0-9]", "[A-Fa-f]"), window=24, min_entropy=3.0
    ),
    CharacterClass(
        "entropy_upper", "[A-Z0-9]", ("[0-9]", "[A-Z]"), window=20, min_entropy=3.5
    ),
    CharacterClass(
        "entropy_lower", "[a-z0-9]", ("[0-9]", "[a-z]"), window=20, min_entropy=3.5
    ),
)

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
_CONTEXT_CHARS = 24


@dataclass(frozen=True)
class AllowList:
    """Rules that suppress high-entropy false positives by exact value, by pattern or by preceding text."""

    values: frozenset[str] = frozenset()
    patterns: tuple[str, ...] = (
        r"(?i)example|placeholder|changeme|redacted",
        r"(?i)abcdefgh|01234567",
        r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
        r"^sha(1|256|384|512)-",
        # Identifiers and paths: words, each with an optional acronym prefix or short numeric suffix.
        r"^(?:[A-Z]{0,5}[a-z]{3,}+[0-9]{0,4}+|[A-Z][a-z]|[/_+-]++(?:[0-9]++|[A-Za-z0-9]{1,3}+(?![A-Za-z0-9]))?)++$",
    )
    prefixes: tuple[str, ...] = (
        r";base64,",
        r"(?i)\b(commit|checksum|md5|sha-?(1|256|512))[ :=]+",
    )

    def allows(self, text: str, start: int, end: int) -> bool:
        """Return whether the candidate ``text[start:end]`` is allow-listed."""
        value = text[start:end]
        preceding_text = text[max(start - _CONTEXT_CHARS, 0) : start]
        return (
            value in self.values
            or any(re.search(pattern, value) for pattern in self.patterns)
            or any(
                re.search(rf"{prefix}\Z", preceding_text) for prefix in self.prefixes
            )
        )


def window_entropies(candidate: str, window: int) -> np.ndarray:
    """Return the Shannon entropy in bits of each sliding window of ``window`` characters in an ASCII string.

    Each step changes only the counts of the characters entering and leaving the window, so the sum of
    ``count * log2(count)`` is updated incrementally instead of being recomputed.
    """
    symbols = np.frombuffer(candidate.encode(), np.uint8).astype(np.int64)
    keys = symbols * (len(symbols) + window) + np.arange(len(symbols))
    sorted_keys = np.sort(keys)
    ranks = np.searchsorted(sorted_keys, keys)
    count_on_entering = ranks - np.searchsorted(sorted_keys, keys - window, "right")
    count_after_leaving = np.searchsorted(sorted_keys, keys + window) - ranks - 1

    counts = np.arange(1, window + 1)
    increments = np.diff(counts * np.log2(counts), prepend=0)
    deltas = increments[count_on_entering]
    deltas[window:] -= increments[count_after_leaving[:-window]]
    return np.log2(window) - np.cumsum(deltas)[window - 1 :] / window


def find_secrets(
    docs: DataFrame,
    allow: AllowList = AllowList(),
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES,
    whole_matches: bool = False,
) -> DataFrame:
    """Add or replace the ``secrets`` column, an array of (kind, start, end) spans.

    Offsets are zero-based code points, end exclusive. An assignment's span covers its value, or with ``whole_matches``
    runs from its keyword to the end of its value. Spans are sorted by start, then by kind as listed in ``PATTERNS`` and
    ``classes``. Pattern spans are never suppressed. An entropy span covers a whole candidate, and is omitted if it is
    fully covered by spans that were already reported or allow-listed.

    Each row is scanned independently and in full. Null and empty texts have no spans, and empty input returns no rows.
    """
    kinds = [rule.kind for rule in (*PATTERNS, *classes)]

    def scan_texts(texts: pa.Array) -> pa.Array:
        spans = [[] for _ in range(len(texts))]
        coverage_masks: dict[int, np.ndarray] = {}

        def mark_covered(row: int, text: str, start: int, end: int) -> bool:
            """Mark a span as covered and return whether any part of it was previously uncovered."""
            if row not in coverage_masks:
                coverage_masks[row] = np.zeros(len(text), bool)
            is_new = not coverage_masks[row][start:end].all()
            coverage_masks[row][start:end] = True
            return is_new

        for pattern in PATTERNS:
            for row, text, match in _iter_matches(
                texts, pattern.hint, pattern.expression
            ):
                if len(match[pattern.group]) >= pattern.min_length:
                    span = match.span(0 if whole_matches else pattern.group)
                    mark_covered(row, text, *span)
                    spans[row].append((pattern.kind, *span))
        for char_class in classes:
            candidate_regex = f"{char_class.alphabet}{{{char_class.window},}}"
            for row, text, match in _iter_matches(
                texts, candidate_regex, candidate_regex
            ):
                is_new = _is_high_entropy(match[0], char_class) and mark_covered(
                    row, text, *match.span()
                )
                if is_new and not allow.allows(text, *match.span()):
                    spans[row].append((char_class.kind, *match.span()))
        sorted_spans = [
            sorted(row_spans, key=lambda span: (span[1], kinds.index(span[0])))
            for row_spans in spans
        ]
        return pa.array(sorted_spans, pa.list_(_SPAN_TYPE))

    scan_udf = chunked_udf(
        scan_texts, "array<struct<kind: string, start: int, end: int>>"
    )
    return docs.withColumn("secrets", scan_udf(text_or_empty()))


def _iter_matches(
    texts: pa.Array, prefilter: str, regex: str
) -> Iterator[tuple[int, str, re.Match]]:
    row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, prefilter))
    for row, text in zip(
        row_indices.to_pylist(), decode_texts(texts.take(row_indices)), strict=True
    ):
        for match in re.finditer(regex, text, re.ASCII):
            yield row, text, match


def _is_high_entropy(candidate: str, char_class: CharacterClass) -> bool:
    has_required_chars = all(
        re.search(pattern, candidate) for pattern in char_class.mixes
    )
    return (
        has_required_chars
        and window_entropies(candidate, char_class.window).max()
        >= char_class.min_entropy
    )
