"""Rule-based quality filtering of documents and, based on their aggregate failure rates, of their hosts.

Each host's failure rate is shrunk toward the corpus-wide rate using a beta prior fitted to all hosts. A small host is
therefore not rejected for a few bad documents, while a host that fails consistently has all its documents rejected.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from quarterbook.core.frames import aggregate, with_columns, ensure_min_partitions
from quarterbook.core.joins import lookup_join
from quarterbook.core.workspace import materialize
from quarterbook.llm.corpus import (
    ROW_KEY,
    unnest_columns,
    nest_columns,
    flag_candidate_ids,
    apply_text_udf,
)
from quarterbook.llm.words import hash_windows, hash_words

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# A document that fails a base rule is rejected. Failing a soft rule only counts toward its host's failure rate.
BASE_RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
}
SOFT_RULES = {
    "symbol_heavy": "10 * n_symbols > n_words",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
}

_SYMBOLS = b"#*$%&|<>"
_WHITESPACE_BYTES = b" \t\n\v\f\r"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_REPEAT_NGRAM_SIZE = 3

# The prior is at least as strong as a uniform prior, and stays finite even when all hosts have the same rate.
_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 10_000.0


class BetaPrior(NamedTuple):
    """A beta prior on a host's failure rate, given by its ``mean`` and its ``strength`` as a document pseudo-count."""

    mean: float
    strength: float


def _count_repeat_words(hashes: np.ndarray) -> int:
    ngrams = hash_windows(hashes, _REPEAT_NGRAM_SIZE)
    sorted_ngrams = np.sort(ngrams)
    duplicates = sorted_ngrams[1:][sorted_ngrams[1:] == sorted_ngrams[:-1]]
    if not len(duplicates):
        return 0
    is_duplicate = (
        duplicates.take(duplicates.searchsorted(ngrams), mode="clip") == ngrams
    )
    return np.count_nonzero(np.convolve(is_duplicate, np.ones(_REPEAT_NGRAM_SIZE)))


def measure_text(text: bytes) -> tuple[int, ...]:
    """Compute the ``QUALITY_METRICS`` for one text."""
    hashes = hash_words(text)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(hashes),
        len(text.translate(None, _WHITESPACE_BYTES + _CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeat_words(hashes),
    )


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta prior to per-host ``n_docs`` and ``n_failed`` by the weighted method of moments (Kleinman, 1973)."""
    n_hosts, n_docs, mean, rate_squares, size_squares = aggregate(
        hosts,
        [],
        n_hosts="count(*)",
        total="sum(n_docs)",
        mean="sum(n_failed) / sum(n_docs)",
        rate_squares="sum(pow(n_failed, 2) / n_docs)",
        size_squares="sum(pow(n_docs, 2))",
    ).first()
    if n_hosts < 2 or n_hosts == n_docs or mean in (0, 1):
        return BetaPrior(mean or 0.0, _MAX_STRENGTH)
    # Intraclass correlation: the variance in rates beyond sampling noise, as a fraction of the maximum possible.
    chi_squared = (rate_squares - n_docs * mean**2) / (mean * (1 - mean))
    correlation = (chi_squared - (n_hosts - 1)) / (
        n_docs - size_squares / n_docs - (n_hosts - 1)
    )
    strength = 1 / correlation - 1 if correlation > 0 else _MAX_STRENGTH
    return BetaPrior(mean, min(max(strength, _MIN_STRENGTH), _MAX_STRENGTH))


def evaluate_hosts(
    rule_results: DataFrame, max_failure_rate: float, deviations: float
) -> DataFrame:
    """Compute ``host_failure_rate`` and ``host_rejected`` per host from each document's ``host`` and ``failed_rules``.

    A host is rejected if its posterior mean failure rate exceeds both ``max_failure_rate`` and the corpus-wide rate by
    more than ``deviations`` posterior standard deviations.
    """
    with_host = rule_results.filter("host IS NOT NULL")
    hosts = materialize(
        aggregate(
            with_host,
            ["host"],
            n_docs="count(*)",
            n_failed="count_if(size(failed_rules) > 0)",
        )
    )
    prior = fit_prior(hosts)
    weight = f"(n_docs + {prior.strength}D)"
    posterior = with_columns(
        hosts,
        host_failure_rate=f"(n_failed + {prior.mean * prior.strength}D) / {weight}",
    )
    margin = f"{deviations}D * sqrt(host_failure_rate * (1 - host_failure_rate) / ({weight} + 1))"
    return with_columns(
        posterior,
        host_rejected=f"host_failure_rate - {margin} > {max(max_failure_rate, prior.mean)}D",
    )


def _apply_quality_rules(
    rows: DataFrame,
    base_rules: Mapping[str, str] = BASE_RULES,
    soft_rules: Mapping[str, str] = SOFT_RULES,
    max_failure_rate: float = 0.6,
    deviations: float = 2.0,
) -> DataFrame:
    metrics = apply_text_udf(
        measure_text, ", ".join(f"{name} bigint" for name in QUALITY_METRICS)
    )
    with_metrics = (
        ensure_min_partitions(rows)
        .withColumn("measures", metrics)
        .select("*", "measures.*")
        .drop("measures", "text")
    )
    failure_exprs = ", ".join(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in {**base_rules, **soft_rules}.items()
    )
    rule_results = materialize(
        with_columns(
            with_metrics,
            host="nullif(lower(trim(string(host))), '')",
            failed_rules=f"array_compact(array({failure_exprs}))",
            base_failed=" OR ".join(
                f"({condition})" for condition in base_rules.values()
            )
            or "false",
        )
    )
    joined = lookup_join(
        rule_results,
        evaluate_hosts(rule_results, max_failure_rate, deviations),
        ["host"],
        salt_from="doc_id",
    )
    return with_columns(
        joined,
        host_rejected="host_rejected IS TRUE",
        kept="NOT base_failed AND host_rejected IS NOT TRUE",
    )


def evaluate_documents(docs: DataFrame, host: str = "source", **policy) -> DataFrame:
    """Return ``doc_id``, the ``QUALITY_METRICS``, the failed rules, the host's result and ``kept`` for each input row.

    ``host`` is a SQL expression for the document's domain, such as ``parse_url(url, 'HOST')``; its value is trimmed and
    lowercased. ``policy`` may set ``base_rules`` and ``soft_rules``, as SQL predicates over the metrics, and the
    thresholds of ``evaluate_hosts``.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters in ``#*$%&|<>``, ``n_dup_lines`` the
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words covered by repeated trigrams.

    Null or empty texts have no words and fail; long texts are measured in full. Documents without a host are evaluated
    on document-level rules only. Null and duplicate ids pass through, and each duplicate row counts toward its host's
    failure rate. Other columns are ignored, and empty input gives an empty result.
    """
    evaluated = _apply_quality_rules(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text", f"{host} AS host"), **policy
    )
    result_columns = [
        "base_failed",
        "kept",
        "failed_rules",
        "host",
        "host_failure_rate",
        "host_rejected",
    ]
    return evaluated.select("doc_id", *QUALITY_METRICS, *result_columns)


def drop_rejected(docs: DataFrame, host: str = "source", **policy) -> DataFrame:
    """Return the rows that ``evaluate_documents`` keeps, preserving all input columns regardless of their names."""
    join_key = f"struct({ROW_KEY} AS row_key, {host} AS host)"
    evaluated = _apply_quality_rules(
        docs.selectExpr(f"{join_key} AS key", "doc_id", "text", f"{host} AS host"),
        **policy,
    )
    rejected_keys = materialize(evaluated.filter("NOT kept").select("key").distinct())
    # Only candidates for rejection are shuffled for the anti join.
    rows = flag_candidate_ids(
        nest_columns(docs, key=join_key, row_key=ROW_KEY),
        rejected_keys.select("key.row_key"),
    )
    kept_candidates = rows.filter("marked").join(rejected_keys, "key", "anti")
    return unnest_columns(
        rows.filter("marked IS NOT TRUE")
        .select("row")
        .union(kept_candidates.select("row"))
    )
