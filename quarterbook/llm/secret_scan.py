"""Detect and redact credentials in text using known patterns and Shannon entropy."""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length

from quarterbook.core.frames import ensure_min_partitions
from quarterbook.llm.corpus import (
    unnest_columns,
    nest_columns,
    apply_text_udf,
    select_texts,
)


class SecretPattern(NamedTuple):
    """A regex whose matches are secrets if ``group`` has at least ``min_length`` characters."""

    pattern: re.Pattern
    group: int = 0
    min_length: int = 0


class EntropyRule(NamedTuple):
    """Flags a run of ``alphabet`` characters if any ``window`` has at least ``min_bits`` of entropy per character."""

    alphabet: str
    window: int
    min_bits: float


class Span(NamedTuple):
    """The kind and location of a finding, as zero-based code point offsets with ``end`` exclusive."""

    kind: str
    start: int
    end: int


_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = {
    "assign": SecretPattern(
        re.compile(_ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII),
        group=2,
        min_length=12,
    ),
    "access": SecretPattern(re.compile("AKIA[A-Z0-9]{14,}")),
    "hex": SecretPattern(re.compile("[0-9a-f]{16,}")),
}

# Each threshold is more than two standard deviations below the mean entropy of a random window.
ENTROPY_RULES = {
    "entropy_hex": EntropyRule("0-9A-Fa-f", window=24, min_bits=3.0),
    "entropy_base64": EntropyRule(r"A-Za-z0-9+/_\-", window=20, min_bits=3.7),
}

# High-entropy false positives: words, paths and camel-case names; plain numbers; UUIDs; subresource integrity hashes;
# placeholders and sequential characters. A candidate is suppressed if any of these patterns matches within it.
ALLOW_LIST = (
    r"^(?:(?:[A-Z]?[a-z]++(?:[A-Z][a-z]{2,}+|By|In|Of|To|Id)*+|[A-Z]++)?+[0-9]*+(?:[-_/+]++|$))++$",
    r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    r"^sha(?:1|256|384|512)-",
    r"(?i)example|placeholder|abcdefgh|0123456789",
)


def window_entropies(candidate: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window in bits per character, updating two counts per step."""
    weights = [count * math.log2(count or 1) for count in range(window + 1)]
    counts, total = defaultdict(int), 0.0
    for index, incoming in enumerate(candidate):
        if index >= window:
            outgoing = candidate[index - window]
            counts[outgoing] -= 1
            total -= weights[counts[outgoing] + 1] - weights[counts[outgoing]]
        total += weights[counts[incoming] + 1] - weights[counts[incoming]]
        counts[incoming] += 1
        if index >= window - 1:
            yield math.log2(window) - total / window


class SecretScanner:
    """Scans a text for secrets. The allow-list suppresses only entropy findings, never ``SECRET_PATTERNS`` matches."""

    def __init__(
        self,
        entropy_rules: dict[str, EntropyRule] = ENTROPY_RULES,
        allow_list: Sequence[str] = ALLOW_LIST,
    ):
        self._classes = entropy_rules
        self._runs = {
            kind: re.compile(f"[{rule.alphabet}]{{{rule.window},}}")
            for kind, rule in entropy_rules.items()
        }
        self._allowed = [re.compile(pattern) for pattern in allow_list]
        alphabet = "".join(rule.alphabet for rule in entropy_rules.values())
        min_window = min(rule.window for rule in entropy_rules.values())
        self._candidates = re.compile(f"(?<![{alphabet}])[{alphabet}]{{{min_window},}}")

    def _random_runs(self, text: str) -> Iterator[Span]:
        for candidate in self._candidates.finditer(text):
            if any(allowed.search(candidate[0]) for allowed in self._allowed):
                continue
            kind_by_span = {}
            for kind, rule in self._classes.items():
                for run in self._runs[kind].finditer(text, *candidate.span()):
                    if any(
                        entropy >= rule.min_bits
                        for entropy in window_entropies(run[0], rule.window)
                    ):
                        kind_by_span.setdefault(run.span(), kind)
            yield from (Span(kind, *span) for span, kind in kind_by_span.items())

    def spans(self, text: str) -> list[Span]:
        """Return all findings, sorted by start, then in ``SECRET_PATTERNS`` and entropy rule order. They may overlap."""
        pattern_spans = [
            Span(kind, *match.span())
            for kind, rule in SECRET_PATTERNS.items()
            for match in rule.pattern.finditer(text)
            if len(match[rule.group]) >= rule.min_length
        ]
        return sorted(
            [*pattern_spans, *self._random_runs(text)], key=lambda span: span.start
        )

    def redacted(self, text: str, marker: str) -> str | None:
        """Replace each group of overlapping findings with one marker. Return ``None`` if there are no findings."""
        parts, cursor = [], 0
        for span in self.spans(text):
            if span.start >= cursor:
                parts += [text[cursor : span.start], marker]
            cursor = max(cursor, span.end)
        return "".join([*parts, text[cursor:]]) if parts else None


def find_secrets(docs: DataFrame, scanner: SecretScanner | None = None) -> DataFrame:
    """Return ``doc_id`` and ``spans``, an array of ``kind``, ``start`` and ``end`` structs, for each input row.

    Null or empty text has no spans, and long text is scanned in full in linear time. Null ids, duplicate ids and
    duplicate rows pass through. Other columns are ignored, and empty input gives an empty result.
    """
    scanner = scanner or SecretScanner()
    spans_type = "array<struct<kind: string, start: bigint, end: bigint>>"
    spans = apply_text_udf(
        lambda text: scanner.spans(text.decode(errors="replace")), spans_type
    )
    return ensure_min_partitions(select_texts(docs)).select(
        "doc_id", spans.alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner | None = None,
    marker: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace the secrets that ``find_secrets`` detects in each row's ``text`` with ``marker``.

    If ``length_column`` exists, it is updated to the new length, in code points, of each redacted text. Null texts,
    texts without findings and all other columns, regardless of name, are left unchanged.
    """
    scanner = scanner or SecretScanner()
    redacted = apply_text_udf(
        lambda text: scanner.redacted(text.decode(errors="replace"), marker), "string"
    )
    scanned = ensure_min_partitions(nest_columns(docs, text="text")).select(
        "row", redacted.alias("redacted")
    )
    row = col("row").withField("text", coalesce("redacted", "row.text"))
    if length_column in docs.columns:
        row = row.withField(
            length_column, coalesce(length("redacted"), col("row")[length_column])
        )
    return unnest_columns(scanned.select(row.alias("row")))
