import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarterbook.llm import exact_duplicates, queries, queries_sql
from quarterbook.llm.exact_duplicates import (
    Snapshot,
    assign_to_snapshots,
    compute_digests,
    drop_duplicates,
    find_duplicates,
    group_by_digest,
    prefilter_entries,
    build_snapshot,
)
from quarterbook.llm.fuse_filter import build_filter
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.llm.texts import CONFLICTING_COLUMN_NAMES, lower_ascii, make_edge_case_rows


def compute_expected_duplicates(rows: list[tuple]) -> list[tuple]:
    ids_by_digest = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0]), reverse=True
    ):
        ids_by_digest[hashlib.sha256(lower_ascii(text).encode()).digest()].append(
            doc_id
        )
    return [
        (doc_id, ids[0], len(ids), rank == 0, digest)
        for digest, ids in ids_by_digest.items()
        for rank, doc_id in enumerate(ids)
    ]


@pytest.mark.parametrize("n_keys", [0, 1, 2, 3, 50, 3000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(n_keys):
    keys, absent_keys = np.split(
        np.random.default_rng(n_keys).integers(0, 2**64, n_keys + 100_000, np.uint64),
        [n_keys],
    )
    fuse_filter = build_filter(np.concatenate([keys, keys[:5]]))
    assert (
        fuse_filter.may_hold(keys).all()
        and fuse_filter.may_hold(absent_keys).mean() < 0.006
    )
    assert n_keys < 100_000 or 8 * len(fuse_filter.cells) < 10 * n_keys


def test_sample_documents_match_sql(spark, tables):
    assert_matches_sql(
        queries.exact_duplicate_groups(spark, tables),
        tables,
        queries_sql.EXACT_DUPLICATE_GROUPS,
    )


@pytest.mark.parametrize("n_batches", [1, 3])
def test_edge_case_rows_and_skewed_text_match_brute_force(
    documents, large_scale_paths, n_batches
):
    rows = make_edge_case_rows() + [
        (100 + n, "Hot É" if n % 2 else f"hot é{n % 40 or ''}") for n in range(300)
    ]
    assert_rows_equal(
        find_duplicates(documents(rows, *CONFLICTING_COLUMN_NAMES), n_batches),
        compute_expected_duplicates(rows),
    )


def test_drop_duplicates_keeps_one_unmodified_row_per_text(documents):
    docs_df = documents(make_edge_case_rows(), *CONFLICTING_COLUMN_NAMES, "tie_break")
    deduped_rows = collect_rows(drop_duplicates(docs_df))
    input_rows = collect_rows(docs_df)
    assert all(row in input_rows for row in deduped_rows)
    assert Counter(row[0] for row in deduped_rows) == Counter(
        row[0] for row in compute_expected_duplicates(make_edge_case_rows()) if row[3]
    )


def test_empty_input_returns_no_rows(documents):
    assert (
        find_duplicates(documents([])).isEmpty()
        and drop_duplicates(documents([])).isEmpty()
    )


def test_saved_snapshot_deduplicates_larger_incremental_batch(documents, store):
    existing_df = documents([(n, f"text {n}") for n in range(1000)])
    build_snapshot(
        existing_df, assign_to_snapshots(existing_df, []), bucket_digests=50
    ).save(store)
    snapshot = Snapshot.load(store, existing_df)
    incoming_df = documents([(n, f"TEXT {n}") for n in range(900, 5000)])
    assert (
        100
        <= prefilter_entries(
            group_by_digest(compute_digests(incoming_df)), snapshot, bucket_digests=50
        ).count()
        < 150
    )
    assert_rows_equal(
        assign_to_snapshots(incoming_df, [snapshot]).select("row_key.doc_id", "home"),
        [(n, int(n > 999)) for n in range(900, 5000)],
    )


def test_byte_comparison_rejects_hash_collisions(documents, monkeypatch):
    monkeypatch.setattr(
        exact_duplicates, "_digest", lambda text: len(text).to_bytes(32)
    )
    existing_df = documents([(1, "same"), (2, "apple")])
    incoming_df = documents([(3, "SAME"), (4, "lemon")])
    assigned_df = assign_to_snapshots(
        incoming_df, [build_snapshot(existing_df, assign_to_snapshots(existing_df, []))]
    )
    assert_rows_equal(assigned_df.select("row_key.doc_id", "home"), [(3, 0), (4, 1)])
