"""Exact, linear-time pruning of near-duplicate candidates that cannot be similar to any other candidate.

A private shingle occurs in only one candidate document, so it is in no intersection. Most documents that only share
boilerplate or a template have too many private shingles to reach the threshold with any other document.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarterbook.core.frames import aggregate, with_columns
from quarterbook.core.joins import lookup_join
from quarterbook.core.workspace import materialize
from quarterbook.llm.corpus import each_value, map_to_rows
from quarterbook.llm.words import iter_blocks, run_start_mask, iter_runs

_SHINGLE_OWNER_DTYPE = np.dtype([("shingle", "<u8"), ("set_no", "<i8")])
_SHARED_OWNER = -1
_SHINGLES_PER_SHARD = 1 << 20


def _merge_shingle_owners(records: np.ndarray) -> np.ndarray:
    """Return the distinct shingles in sorted order, each with its owning set, or ``_SHARED_OWNER`` if it has several."""
    sorted_records = records.take(records["shingle"].argsort())
    is_run_start = run_start_mask(sorted_records["shingle"])
    sorted_records["set_no"][~np.append(is_run_start[1:], True)] = _SHARED_OWNER
    return sorted_records.compress(is_run_start)


def _emit_shingle_owners(
    n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, bytes]]:
    """Yield shingle owner records by shard, combined map-side so that even a hot shingle shuffles one record per block."""
    rows = (row for batch in batches for row in zip(*map(each_value, batch.columns)))
    for set_numbers, sets in iter_blocks(rows, 8 * _SHINGLES_PER_SHARD):
        shingles = np.frombuffer(b"".join(sets), np.uint64)
        records = np.empty(len(shingles), _SHINGLE_OWNER_DTYPE)
        records["shingle"], records["set_no"] = shingles, np.repeat(
            set_numbers, [len(packed) // 8 for packed in sets]
        )
        merged = _merge_shingle_owners(records)
        yield from (
            (shard, merged[run].tobytes())
            for shard, run in iter_runs((merged["shingle"] >> 32) * n_shards >> 32)
        )


def _count_private_shingles(shard: pa.Table) -> pa.Table:
    owners = _merge_shingle_owners(
        np.frombuffer(b"".join(each_value(shard["claims"])), _SHINGLE_OWNER_DTYPE)
    )["set_no"]
    return pa.table(
        list(np.unique(owners[owners != _SHARED_OWNER], return_counts=True)),
        ["set_no", "n_private"],
    )


def prune_candidates(
    members: DataFrame, sets: DataFrame, threshold: Fraction, min_shingles: int
) -> DataFrame:
    """Return the ``members`` that could still have a match in their region, given the shingle ``sets`` by ``doc_id``.

    With at most ``min_shingles`` shingles in total, comparing is cheaper than pruning, so all members are returned.
    """
    member_sizes = materialize(members.distinct().join(sets.drop("shingles"), "doc_id"))
    n_shingles = member_sizes.selectExpr("coalesce(sum(n_shingles), 0)").first()[0]
    if n_shingles <= min_shingles:
        return member_sizes.select(members.columns)
    n_shards = max(
        math.ceil(n_shingles / _SHINGLES_PER_SHARD),
        sets.sparkSession.sparkContext.defaultParallelism,
    )
    member_sets = sets.join(member_sizes.select("set_no"), "set_no", "semi").select(
        "set_no", "shingles"
    )
    owners = map_to_rows(
        member_sets,
        partial(_emit_shingle_owners, n_shards),
        "shard bigint, claims binary",
    )
    shard_counts = owners.groupBy("shard").applyInArrow(
        _count_private_shingles, "set_no bigint, n_private bigint"
    )
    private_counts = aggregate(shard_counts, ["set_no"], n_private="sum(n_private)")

    min_sizes = aggregate(member_sizes, ["region"], smallest="min(n_shingles)")
    stats = lookup_join(
        member_sizes, min_sizes, ["region"], "inner", salt_from="doc_id"
    ).join(private_counts, "set_no", "left")
    # Jaccard upper bound: the best possible match has every non-private shingle, and only as many others as it needs
    # to reach the size of the region's smallest set.
    bounds = with_columns(stats.fillna(0, "n_private"), common="n_shingles - n_private")
    min_union = "n_private + greatest(smallest, common)"
    return bounds.filter(
        f"common * {threshold.denominator} >= ({min_union}) * {threshold.numerator}"
    ).select(members.columns)
