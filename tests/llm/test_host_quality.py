from collections import Counter

import numpy as np
import pytest

from quarterbook.core.frames import create_local_df
from quarterbook.llm import queries
from quarterbook.llm.host_quality import (
    QUALITY_METRICS,
    drop_rejected,
    fit_prior,
    evaluate_documents,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    make_edge_case_rows,
    generate_text,
    split_words,
)

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def compute_expected_quality(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    metrics = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return doc_id, *metrics, failed, not failed


def test_sample_documents_match_brute_force(spark, tables, sample_rows):
    result_df = queries.quality_verdicts(spark, tables).select(
        "doc_id", *QUALITY_METRICS, "base_failed", "kept"
    )
    assert_rows_equal(
        result_df, [compute_expected_quality(*row) for row in sample_rows]
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_case_rows_with_null_host_match_brute_force(documents, rows):
    result_df = evaluate_documents(
        documents(rows, *CONFLICTING_COLUMN_NAMES), host="NULL"
    )
    assert_rows_equal(
        result_df.select("doc_id", *QUALITY_METRICS, "base_failed", "kept"),
        [compute_expected_quality(*row) for row in rows],
    )


def test_passing_documents_are_dropped_only_for_hosts_with_enough_failures(
    spark, large_scale_paths
):
    pass_fail_counts = {f"site{i}": (40 - i, i) for i in range(12)}
    pass_fail_counts |= {"spam": (10, 300), "unlucky": (1, 3), None: (2, 40)}
    texts = [
        (text, host)
        for host, (n_passed, n_failed) in pass_fail_counts.items()
        for text in [generate_text(7, 80)] * n_passed + ["too short"] * n_failed
    ]
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate([*texts, (generate_text(8, 80), " SPAM ")])
    ]
    evaluated_rows = evaluate_documents(
        create_local_df(spark, rows, DOCUMENTS_SCHEMA)
    ).collect()
    assert {row.host for row in evaluated_rows if row.host_rejected} == {"spam"}
    assert Counter(row.host for row in evaluated_rows if row.kept) == {
        host: n_passed
        for host, (n_passed, _) in pass_fail_counts.items()
        if host != "spam"
    }
    failure_rates = {row.host: row.host_failure_rate for row in evaluated_rows}
    assert (
        0
        < failure_rates["site0"]
        < failure_rates["site11"]
        < failure_rates["unlucky"]
        < 0.75
        and failure_rates[None] is None
    )


def test_soft_rule_penalizes_host_without_directly_rejecting_documents(spark):
    # Synthetic, deliberately garbled text.
    garbled_text = generate_text(9, 80).replace(" ", "# ")
    rows = (
        [(garbled_text, "noisy")] * 50
        + [(garbled_text, "fine")]
        + [(generate_text(9, 80), "fine")] * 90
    )
    evaluated_df = evaluate_documents(
        create_local_df(
            spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], DOCUMENTS_SCHEMA
        )
    )
    outcomes_df = evaluated_df.select(
        "host", "failed_rules", "base_failed", "kept"
    ).distinct()
    expected = [
        ("noisy", ["symbol_heavy"], False, False),
        ("fine", ["symbol_heavy"], False, True),
    ]
    assert_rows_equal(outcomes_df, [*expected, ("fine", [], False, True)])


def test_fit_prior_recovers_beta_parameters_from_simulated_hosts(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 200, 4000)
    failure_counts = rng.binomial(doc_counts, rng.beta(3, 12, len(doc_counts)))
    prior = fit_prior(
        create_local_df(
            spark,
            list(zip(doc_counts, failure_counts)),
            "n_docs bigint, n_failed bigint",
        )
    )
    assert prior.mean == pytest.approx(
        0.2, abs=0.01
    ) and prior.strength == pytest.approx(15, rel=0.15)


def test_drop_rejected_preserves_columns_and_duplicate_rows(documents):
    docs_df = documents(make_edge_case_rows(), *CONFLICTING_COLUMN_NAMES, "n_words")
    filtered_df = drop_rejected(docs_df, host="'one host'")
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(
        filtered_df,
        [
            row
            for row in collect_rows(docs_df)
            if compute_expected_quality(*row[:2])[-1]
        ],
    )
