"""Tests for secret detection and redaction. All credentials are dummy test values."""

import hashlib
import math
import random
import re
import string
import time
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quarterbook.llm import queries
from quarterbook.llm.secret_scan import (
    SECRET_PATTERNS,
    SecretScanner,
    find_secrets,
    redact_secrets,
    window_entropies,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.texts import CONFLICTING_COLUMN_NAMES, make_edge_case_rows, generate_text

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
HIGH_ENTROPY_KEY = "q7Zp2LxV9mKd4RtB8wYc1NhF"
FRAGMENTS = [
    "token",
    "API_KEY",
    "to\u212aen",
    "=",
    ": ",
    '"',
    " ",
    "AKIA",
    "ZZZZZZZ",
    "0123abcd",
    "🙂",
    "x.y",
]


def find_pattern_spans(text: str) -> list[tuple]:
    spans = [
        ("assign", *match.span())
        for match in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(match[2]) >= 12
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


@given(st.lists(st.sampled_from(FRAGMENTS), min_size=10, max_size=60).map("".join))
def test_known_patterns_match_brute_force(text):
    assert [
        span for span in SecretScanner().spans(text) if span.kind in SECRET_PATTERNS
    ] == find_pattern_spans(text)


@given(st.text("abcd01", max_size=60), st.integers(1, 12))
def test_sliding_window_entropy_matches_brute_force(text, window_size):
    window_counts = [
        Counter(text[start : start + window_size])
        for start in range(len(text) - window_size + 1)
    ]
    expected = [
        -sum(n / window_size * math.log2(n / window_size) for n in counts.values())
        for counts in window_counts
    ]
    assert list(window_entropies(text, window_size)) == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize(
    "alphabet", [string.ascii_letters + string.digits + "+/", "0123456789ABCDEF"]
)
def test_detects_random_keys_with_high_recall(alphabet):
    rng, scanner = random.Random(0), SecretScanner()
    keys = ["".join(rng.choices(alphabet, k=32)) for _ in range(1000)]
    assert (
        sum(
            (4, 36) in [span[1:] for span in scanner.spans(f"use {key} here")]
            for key in keys
        )
        >= 990
    )


def test_sliding_window_detects_key_inside_low_entropy_padding():
    assert [
        span.kind
        for span in SecretScanner().spans("x" * 500 + HIGH_ENTROPY_KEY + "x" * 500)
    ] == ["entropy_base64"]


@pytest.mark.parametrize(
    "harmless",
    [
        "Donaudampfschifffahrtsgesellschaft",
        "the-quick-brown-fox-jumps-over-2024",
        "/usr/local/share/doc/python3/changelog",
        "getQuickBrownFoxByZipWithJump",
        "3f2b8c1e-9d47-4a6b-b5e0-7c1d2e8f9a03",
        f"sha384-{HIGH_ENTROPY_KEY}",
    ],
)
def test_allow_list_suppresses_false_positives(harmless):
    assert SecretScanner().spans(f"see {harmless}.") == []


def test_allow_list_does_not_suppress_known_patterns():
    text = f"{HIGH_ENTROPY_KEY} token={HIGH_ENTROPY_KEY}"
    assert [span.kind for span in SecretScanner().spans(text)] == [
        "entropy_base64",
        "assign",
        "entropy_base64",
    ]
    assert [span.kind for span in SecretScanner(allow_list=["^q7Z"]).spans(text)] == [
        "assign"
    ]


@pytest.mark.parametrize("unit", ["a", "aB", "ab-", "token ", "AKIA", "Abc1_"])
def test_scans_long_repetitive_input_in_linear_time(unit):
    start = time.process_time()
    SecretScanner().spans(unit * 100_000 + "9Z!")
    assert time.process_time() - start < 10


def test_sample_documents_match_brute_force_without_false_positives(
    spark, tables, sample_rows
):
    findings_by_id = {
        row.doc_id: row for row in queries.secret_findings(spark, tables).collect()
    }
    assert len(findings_by_id) == len(sample_rows) and any(
        row.spans for row in findings_by_id.values()
    )
    for doc_id, text in sample_rows:
        spans, row = find_pattern_spans(text), findings_by_id[doc_id]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(",")) and bool(
            serialized_spans
        ) == bool(row.spans)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_case_rows_have_no_findings_and_are_unchanged_by_redaction(
    documents, rows
):
    docs_df = documents(rows, *CONFLICTING_COLUMN_NAMES, "redacted")
    assert_rows_equal(find_secrets(docs_df), [(doc_id, []) for doc_id, _ in rows])
    assert redact_secrets(docs_df).columns == docs_df.columns
    assert_rows_equal(redact_secrets(docs_df), collect_rows(docs_df))


def test_redaction_merges_overlapping_spans_at_end_of_long_text(documents):
    prefix = "🙂 " + generate_text(0, 100_000)
    docs_df = documents(
        [
            (1, f"{prefix} Secret: '00112233445566778899aabb' {HIGH_ENTROPY_KEY}"),
            (2, "clean"),
        ]
    )
    redacted_df = redact_secrets(
        docs_df.selectExpr("*", "-1L AS n_chars"), marker="?", length_column="n_chars"
    )
    assert_rows_equal(
        redacted_df, [(1, f"{prefix} ?' ?", len(prefix) + 5), (2, "clean", -1)]
    )
    assert find_secrets(docs_df).filter("doc_id = 1").first().spans[0] == (
        "assign",
        len(prefix) + 1,
        len(prefix) + 34,
    )
