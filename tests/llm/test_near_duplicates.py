from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from quarterbook.core.frames import create_local_df
from quarterbook.llm import queries
from quarterbook.llm.lsh_forest import Forest, assign_regions, signature
from quarterbook.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from quarterbook.llm.private_shingles import prune_candidates
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    replace_random_words,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def compute_expected_clusters(
    rows: list[tuple], width: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = []
    for doc_id, text in rows:
        words = split_words(lower_ascii(text))
        starts = range(max(len(words) - width + 1, 1)) if words else ()
        shingle_sets.append(
            (doc_id, {" ".join(words[start : start + width]) for start in starts})
        )
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        if left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            n_common = len(left & right)
            if (
                100 * n_common >= threshold_pct * (len(left) + len(right) - n_common)
                and right_id not in clusters[left_id]
            ):
                clusters |= dict.fromkeys(
                    merged := clusters[left_id] | clusters[right_id], merged
                )
    return [
        (doc_id, len(shingles), min(clusters[doc_id]), doc_id == min(clusters[doc_id]))
        for doc_id, shingles in shingle_sets
    ]


def test_minhash_match_rate_approximates_jaccard_similarity():
    rng = np.random.default_rng(0)
    forest = Forest.for_similarity(0.8)
    hash_matches = []
    for shingles in rng.integers(0, 2**64, (300, 1000), np.uint64):
        left_sig, right_sig = (
            signature(subset, forest.hash_factors())
            for subset in (shingles[:900], shingles[100:])
        )
        hash_matches.append(
            np.frombuffer(left_sig, np.uint16) == np.frombuffer(right_sig, np.uint16)
        )
    prefix_matches = (
        np.array(hash_matches)[:, : forest.n_trees * forest.min_depth]
        .reshape(300, forest.n_trees, -1)
        .all(axis=2)
    )
    assert np.mean(hash_matches) == pytest.approx(0.8, abs=0.01)
    assert prefix_matches.mean() == pytest.approx(0.8**forest.min_depth, abs=0.02)
    assert prefix_matches.sum(axis=1).min() > forest.spare_trees


def test_assign_regions_splits_only_oversized_branches():
    forest = Forest(n_trees=1, min_depth=2, max_depth=6, region_size=3)
    common_prefix_lengths = np.array([-1, 2, 3, 0, 1, 5, 2, 4, 4, 3])
    indices_by_region = defaultdict(list)
    for index, region in enumerate(assign_regions(common_prefix_lengths, forest)):
        indices_by_region[region].append(index)
    assert list(indices_by_region.values()) == [[0, 1, 2], [3], [4, 5], [6, 7, 8, 9]]
    assert np.bincount(assign_regions(np.array([-1] + [6] * 99), forest)).max() <= 4


def test_sample_documents_match_brute_force(spark, tables, sample_rows):
    assert_rows_equal(
        queries.near_duplicate_groups(spark, tables),
        compute_expected_clusters(sample_rows, 3, 85),
    )


def test_edge_cases_transitive_chain_and_threshold_pairs_match_brute_force(documents):
    chain_words = [f"w{i}" for i in range(400)]
    chain_rows = [
        (200 - step, " ".join(chain_words[3 * step : 3 * step + 60]))
        for step in range(60)
    ]
    boundary_words = [f"v{i}" for i in range(102)]
    boundary_rows = [
        (301, " ".join(boundary_words)),
        (302, " ".join(boundary_words[:87])),
        (303, " ".join(boundary_words[16:])),
    ]
    rows = make_edge_case_rows() + chain_rows + boundary_rows
    expected = compute_expected_clusters(rows, 3, 85)
    assert [row[2] for row in expected[-3:]] == [301, 301, 303]
    assert_rows_equal(
        find_near_duplicates(documents(rows, *CONFLICTING_COLUMN_NAMES), 3, 0.85),
        expected,
    )


def test_dense_clusters_near_threshold_match_brute_force(documents, large_scale_paths):
    template = generate_text(1, 150)
    boilerplate = generate_text(2, 70)
    texts = [replace_random_words(template, seed, 1 + seed % 5) for seed in range(400)]
    texts += [
        f"{boilerplate} {generate_text(100 + seed // 2, 20)} {seed}"
        for seed in range(200)
    ] + [generate_text(3, 80)] * 300
    rows = [(i * 7919 % 1009, text) for i, text in enumerate(texts)]
    expected = compute_expected_clusters(rows, 5, 80)
    assert 200 < sum(row[3] for row in expected) < 500
    forest = Forest.for_similarity(0.8)._replace(region_size=2)
    assert_rows_equal(
        find_near_duplicates(documents(rows), forest=forest, block_shingles=5000),
        expected,
    )


def test_prune_candidates_drops_only_documents_below_threshold(spark):
    rng = np.random.default_rng(0)
    template = rng.integers(0, 2**64, 90, np.uint64)
    variants = [
        np.append(template[n:], rng.integers(0, 2**64, n, np.uint64)) for n in range(30)
    ]
    rows = [(n, n, 90, shingles.tobytes()) for n, shingles in enumerate(variants)]
    shingle_sets_df = create_local_df(
        spark, rows, "doc_id bigint, set_no bigint, n_shingles bigint, shingles binary"
    )
    candidates_df = prune_candidates(
        shingle_sets_df.selectExpr("0L AS region", "doc_id"),
        shingle_sets_df,
        Fraction(4, 5),
        min_shingles=0,
    )
    # A variant with 10 unique shingles has Jaccard similarity 80/100 with the template, exactly the threshold.
    assert_rows_equal(candidates_df, [(0, n) for n in range(11)])


def test_drop_near_duplicates_keeps_rows_unmodified_and_deduplicates_identical_rows(
    documents,
):
    docs_df = documents(
        [*make_edge_case_rows(), (None, generate_text(6, 60))],
        *CONFLICTING_COLUMN_NAMES,
    )
    deduped_rows = collect_rows(drop_near_duplicates(docs_df))
    input_rows = collect_rows(docs_df)
    assert all(row in input_rows for row in deduped_rows)
    expected = {
        row
        for row, result in zip(
            make_edge_case_rows(),
            compute_expected_clusters(make_edge_case_rows(), 5, 80),
        )
        if result[3]
    }
    assert_rows_equal([row[:2] for row in deduped_rows], list(expected))


def test_empty_input_returns_no_rows(documents):
    assert find_near_duplicates(documents([])).isEmpty()
