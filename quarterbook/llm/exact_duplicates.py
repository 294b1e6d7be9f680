"""Incremental exact deduplication of a corpus that arrives in batches.

Each batch becomes an immutable snapshot of its distinct digests, bucketed, with one binary fuse filter per bucket.
A new batch is first deduplicated internally. Its distinct digests are then probed against the filters of earlier
snapshots, and only the positives are joined with the stored entries and have their texts compared byte for byte.
"""

import hashlib
import math
import string
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarterbook.core.frames import aggregate, with_columns, ensure_min_partitions
from quarterbook.core.joins import lookup_join
from quarterbook.core.workspace import materialize
from quarterbook.llm.corpus import (
    ROW_KEY,
    fetch_texts,
    select_kept_rows,
    apply_text_udf,
)
from quarterbook.llm.fuse_filter import FuseFilter, build_filter
from quarterbook.sources.store import OutputStore

BUCKET_DIGESTS = 250_000

_NORMAL_BYTES = (
    f"binary(translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}'))"
)


class Snapshot(NamedTuple):
    """An immutable set of documents, with one ``digest`` and ``row_key`` entry per distinct text and their filters."""

    documents: DataFrame
    entries: DataFrame
    filters: DataFrame
    n_buckets: int

    def save(self, store: OutputStore) -> None:
        """Write the entries and filters. Texts are not copied, so the source documents must remain in place."""
        store.table("entries").replace(self.entries.orderBy("digest"))
        store.table("filters").replace(self.filters, n_buckets=self.n_buckets)

    @classmethod
    def load(cls, store: OutputStore, documents: DataFrame) -> "Snapshot":
        filters = store.table("filters")
        return cls(
            documents,
            store.table("entries").read(),
            filters.read(),
            filters.manifest()["n_buckets"],
        )


def _digest(text: bytes) -> bytes:
    return hashlib.sha256(text.lower()).digest()


def compute_digests(docs: DataFrame) -> DataFrame:
    """Return each row's ``row_key``, a unique ``row_id`` and the SHA-256 ``digest`` of its ASCII-lowercased text."""
    hashed = ensure_min_partitions(docs.select("doc_id", "text")).withColumn(
        "digest", apply_text_udf(_digest, "binary")
    )
    keyed = with_columns(
        hashed, row_key=ROW_KEY, row_id="monotonically_increasing_id()"
    )
    return materialize(keyed.select("row_key", "row_id", "digest"))


def group_by_digest(digests: DataFrame) -> DataFrame:
    """Return one entry per digest, with its ``group_size`` and the key and id of the row with the largest ``doc_id``."""
    grouped = aggregate(
        digests, ["digest"], group_size="count(*)", last="max(struct(row_key, row_id))"
    )
    return materialize(grouped.select("digest", "group_size", "last.*"))


def _with_bucket(entries: DataFrame, n_buckets: int) -> DataFrame:
    """Assign buckets by digest range, so that entries sorted by digest are also clustered by bucket."""
    bucket = (
        f"shiftright(bigint(conv(hex(substr(digest, 1, 4)), 16, 10)) * {n_buckets}, 32)"
    )
    return entries.selectExpr(
        "digest", "row_key", "xxhash64(digest) AS key", f"{bucket} AS bucket"
    )


def _keys(bucket: pa.Table) -> np.ndarray:
    return bucket["key"].to_numpy().view(np.uint64)


def _build_bucket_filter(bucket: pa.Table) -> pa.Table:
    return pa.Table.from_pylist(
        [
            {
                "bucket_no": bucket["bucket"][0].as_py(),
                **build_filter(_keys(bucket))._asdict(),
            }
        ]
    )


def _probe_bucket_filter(incoming: pa.Table, filters: pa.Table) -> pa.Table:
    is_candidate = np.zeros(len(incoming), bool)
    for filter_row in filters.select(FuseFilter._fields).to_pylist():
        is_candidate |= FuseFilter(**filter_row).may_hold(_keys(incoming))
    return incoming.select(["digest", "row_key"]).filter(is_candidate)


def build_snapshot(
    documents: DataFrame, entries: DataFrame, bucket_digests: int = BUCKET_DIGESTS
) -> Snapshot:
    """Create a snapshot from documents and their ``entries``, building each bucket's filter in a single task."""
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(math.ceil(entries.count() / bucket_digests), parallelism)
    schema = "bucket_no bigint, seed bigint, segment_length bigint, cells binary"
    filters = materialize(
        _with_bucket(entries, n_buckets)
        .groupBy("bucket")
        .applyInArrow(_build_bucket_filter, schema)
    )
    return Snapshot(documents, entries.select("digest", "row_key"), filters, n_buckets)


def prefilter_entries(
    entries: DataFrame, snapshot: Snapshot, bucket_digests: int = BUCKET_DIGESTS
) -> DataFrame:
    """Return the entries that may be in the snapshot, with no false negatives and a false positive rate of 1/256.

    If the batch is larger than the snapshot, its buckets are split further and the filter is replicated to each split.
    """
    n_splits = max(
        math.ceil(entries.count() / (snapshot.n_buckets * bucket_digests)), 1
    )
    incoming = with_columns(
        _with_bucket(entries, snapshot.n_buckets), share=f"int(pmod(key, {n_splits}))"
    )
    filters = with_columns(
        snapshot.filters, share_no=f"explode(sequence(0, {n_splits - 1}))"
    )
    cogrouped = incoming.groupBy("bucket", "share").cogroup(
        filters.groupBy("bucket_no", "share_no")
    )
    return cogrouped.applyInArrow(
        _probe_bucket_filter, entries.select("digest", "row_key").schema
    )


def _fetch_normalized_texts(documents: DataFrame, row_keys: DataFrame) -> DataFrame:
    return fetch_texts(documents, row_keys.toDF("digest", "row_key")).selectExpr(
        "digest", f"{_NORMAL_BYTES} AS content"
    )


def find_known_digests(
    batch: DataFrame, entries: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Return the ``digest`` of each batch entry whose normalized text matches one in the snapshot byte for byte."""
    stored_entries = snapshot.entries.withColumnRenamed("row_key", "stored_key")
    matches = materialize(
        prefilter_entries(entries, snapshot).join(stored_entries, "digest")
    )
    incoming = _fetch_normalized_texts(batch, matches.select("digest", "row_key"))
    existing = _fetch_normalized_texts(
        snapshot.documents, matches.select("digest", "stored_key")
    )
    combined = with_columns(incoming, is_new="true").union(
        with_columns(existing, is_new="false")
    )
    compared = aggregate(
        combined,
        ["digest", "content"],
        on_both="bool_or(is_new) AND NOT bool_and(is_new)",
    )
    return compared.filter("on_both").select("digest")


def assign_to_snapshots(
    batch: DataFrame, snapshots: Sequence[Snapshot], entries: DataFrame | None = None
) -> DataFrame:
    """Return the batch's entries with ``home``, the index of the first snapshot that contains each text.

    New texts get the index of the batch's own future snapshot; pass those entries to ``build_snapshot`` to create it.
    """
    entries = group_by_digest(compute_digests(batch)) if entries is None else entries
    matches = [
        with_columns(find_known_digests(batch, entries, snapshot), home=str(i))
        for i, snapshot in enumerate(snapshots)
    ]
    if not matches:
        return with_columns(entries, home="0")
    first_matches = aggregate(
        reduce(DataFrame.union, matches), ["digest"], home="min(home)"
    )
    return materialize(
        with_columns(
            entries.join(first_matches, "digest", "left"),
            home=f"coalesce(home, {len(snapshots)})",
        )
    )


def _flag_duplicates(docs: DataFrame, n_batches: int) -> DataFrame:
    digests = compute_digests(docs)
    snapshots = []
    batch_entries = []
    digests = with_columns(
        digests, batch_no=f"pmod(xxhash64(row_key.doc_id), {n_batches})"
    )
    for batch_no in range(n_batches):
        batch = docs.filter(f"pmod(xxhash64(bigint(doc_id)), {n_batches}) = {batch_no}")
        entries = assign_to_snapshots(
            batch, snapshots, group_by_digest(digests.filter(f"batch_no = {batch_no}"))
        )
        batch_entries.append(with_columns(entries, batch_no=f"{batch_no}L"))
        if batch_no + 1 < n_batches:
            snapshots.append(
                build_snapshot(batch, entries.filter(f"home = {batch_no}"))
            )
    # Each text has at most one entry per batch.
    text_window = "OVER (PARTITION BY digest, home)"
    duplicate_groups = reduce(DataFrame.unionByName, batch_entries).selectExpr(
        "digest",
        "batch_no",
        f"sum(group_size) {text_window} AS group_size",
        f"max(struct(row_key, row_id)) {text_window} AS keeper",
    )
    joined = lookup_join(
        digests,
        materialize(duplicate_groups),
        ["digest", "batch_no"],
        "inner",
        salt_from="row_id",
    )
    return with_columns(joined, kept="row_id = keeper.row_id")


def find_duplicates(docs: DataFrame, n_batches: int = 2) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text's ``digest`` for each input row.

    Texts are compared after ASCII lowercasing, and the row with the largest ``doc_id`` is kept. The input is
    hash-partitioned by id into ``n_batches`` batches, processed in order; the result does not depend on their number.

    Null texts equal empty ones, and long texts are compared in full. Null ids sort first. Duplicate rows all count
    toward ``group_size``, and exactly one row per group is kept. Other columns are ignored, and empty input gives an
    empty result.
    """
    columns = [
        "row_key.doc_id AS doc_id",
        "keeper.row_key.doc_id AS keep_id",
        "group_size",
        "kept",
        "digest",
    ]
    return _flag_duplicates(docs, n_batches).selectExpr(*columns)


def drop_duplicates(docs: DataFrame, n_batches: int = 2) -> DataFrame:
    """Return the rows that ``find_duplicates`` keeps, preserving all input columns regardless of their names."""
    return select_kept_rows(docs, _flag_duplicates(docs, n_batches))
