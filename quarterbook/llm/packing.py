"""Bin packing of pieces into as few fixed-length sequences as possible, with an optimality bound per partition.

Pieces are distributed across partitions of bounded size and packed by best-fit decreasing. A lower bound from dual
feasible functions (Fekete and Schepers, 2001) identifies the partitions that are provably optimal. The others exchange
the pieces of their underfilled sequences and repack them.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarterbook.core.frames import aggregate, with_columns
from quarterbook.core.workspace import materialize
from quarterbook.llm.corpus import unnest_columns, nest_columns, assign_row_ids

PIECES_PER_PARTITION = 4096

_NUM_DUAL_FEASIBLE_FUNCTIONS = 20
_PLACEMENT_SCHEMA = "row_id bigint, pos bigint, length bigint, sequence_id bigint, offset bigint, offered boolean"


class PackingReport(NamedTuple):
    n_tokens: int
    n_sequences: int
    lower_bound: int


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> np.ndarray:
    """Place each of the descending ``lengths`` in the fullest bin that fits it, and return each item's bin id.

    A bin's id is the index of its first item.
    """
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    bin_ids = []
    for index, length in enumerate(lengths):
        # Bit r of ``free_space_mask`` is set while some bin has exactly r units of free space.
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_ids.append(bins_by_free_space[free_space].pop())
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_ids.append(index)
        bins_by_free_space[free_space - length].append(bin_ids[-1])
        free_space_mask |= 1 << (free_space - length)
    return np.array(bin_ids, np.int64)


def lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on the bins of capacity ``len(counts) - 1`` needed for ``counts[n]`` items of length ``n``.

    A dual feasible function reweights the lengths so that any items that fit in a bin still fit, so the total weight
    bounds the bin count. For each threshold, items shorter than it get zero weight, and items that leave less free
    space than it count as a whole bin. The items in between keep their length or are rounded down by a step function.
    """
    capacity = len(counts) - 1
    lengths = np.arange(capacity + 1)
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    n_large = counts.sum() - counts.cumsum()[capacity - thresholds]
    weightings = [(lengths, capacity)]
    for steps in range(1, _NUM_DUAL_FEASIBLE_FUNCTIONS + 1):
        quotient, remainder = np.divmod(lengths * (steps + 1), capacity)
        weightings.append(
            (
                np.where(remainder, quotient * capacity, lengths * steps),
                steps * capacity,
            )
        )
    bounds = []
    for weights, bin_weight in weightings:
        cumulative_weight = (weights * counts).cumsum()
        medium_weight = (
            cumulative_weight[capacity - thresholds] - cumulative_weight[thresholds - 1]
        )
        bounds.append((n_large + (medium_weight + bin_weight - 1) // bin_weight).max())
    return int(max(bounds))


def _pack_partition(items: pa.Table, capacity: int) -> pa.Table:
    """Repack the items if that reduces the sequence count, and flag the sequences to exchange as ``offered``.

    A partition above its lower bound flags every underfilled sequence. An optimal partition flags only its emptiest,
    since the remainders of several partitions may still add up to a full sequence.
    """
    placements = (
        items.select(["row_id", "pos", "length", "sequence_id"])
        .sort_by("pos")
        .to_pandas()
    )
    bin_ids = best_fit_decreasing(placements["length"].tolist(), capacity)
    if len(np.unique(bin_ids)) < placements["sequence_id"].nunique():
        placements["sequence_id"] = placements["pos"].to_numpy()[bin_ids]
    sequences = placements.groupby("sequence_id")["length"]
    sequence_lengths = sequences.transform("sum")
    should_exchange = sequence_lengths < capacity
    if sequences.ngroups == lower_bound(
        np.bincount(placements["length"], minlength=capacity + 1)
    ):
        should_exchange &= (
            placements["sequence_id"]
            == placements["sequence_id"][sequence_lengths.idxmin()]
        )
    return pa.Table.from_pandas(
        placements.assign(
            offset=sequences.cumsum() - placements["length"], offered=should_exchange
        )
    )


def _pack_partitions(items: DataFrame, partition_expr: str, capacity: int) -> DataFrame:
    grouped = with_columns(items, partition_no=partition_expr).groupBy("partition_no")
    return materialize(
        grouped.applyInArrow(
            lambda group: _pack_partition(group, capacity), _PLACEMENT_SCHEMA
        )
    )


def pack(
    pieces: DataFrame,
    capacity: int = 2048,
    partition_pieces: int = PIECES_PER_PARTITION,
    max_exchanges: int = 3,
) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence. Sequences are filled contiguously from 0.

    Only ``length`` is read; a value that is null or outside 1 to ``capacity`` raises an error. Pieces are distributed
    round-robin in length order, so all partitions get the same length distribution even when it is skewed. An exchange
    round never increases the sequence count.

    Ties in length are broken by stored order, and duplicate rows are each placed. Other columns are passed through,
    except that an existing ``sequence_id`` or ``offset`` is overwritten. Empty input gives an empty result.
    """
    length_expr = f"IF(length BETWEEN 1 AND {capacity}, bigint(length), raise_error('A length is not 1 to {capacity}'))"
    stored, ranked = assign_row_ids(
        nest_columns(pieces, length=length_expr), ["length DESC"]
    )
    n_partitions = max(math.ceil(stored.count() / partition_pieces), 1)
    placements = _pack_partitions(
        with_columns(ranked, sequence_id="pos"), f"pos % {n_partitions}", capacity
    )
    finalized = []
    while (
        n_partitions > 1
        and len(finalized) < max_exchanges
        and (n_to_exchange := placements.filter("offered").count())
    ):
        finalized.append(placements.filter("NOT offered"))
        n_partitions = math.ceil(n_to_exchange / partition_pieces)
        partition_expr = (
            f"pmod(xxhash64({len(finalized)}, sequence_id), {n_partitions})"
        )
        placements = _pack_partitions(
            placements.filter("offered"), partition_expr, capacity
        )
    all_placements = reduce(DataFrame.union, finalized, placements).select(
        "row_id", "sequence_id", "offset"
    )
    return unnest_columns(
        stored.join(all_placements, "row_id"), "sequence_id", "offset"
    )


def build_packing_report(packed: DataFrame, capacity: int = 2048) -> PackingReport:
    """Report a packing's token and sequence counts, with a lower bound on the sequences any packing would need."""
    counts = np.zeros(capacity + 1, np.int64)
    n_sequences = 0
    by_length = aggregate(
        packed, ["length"], n_pieces="count(*)", n_first="count_if(`offset` = 0)"
    )
    for length, n_pieces, n_first in by_length.collect():
        counts[length] = n_pieces
        n_sequences += n_first
    return PackingReport(
        int(counts @ np.arange(capacity + 1)), n_sequences, lower_bound(counts)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, plus ``offsets`` and ``doc_ids`` for attention masks."""
    sequences = aggregate(
        packed,
        ["sequence_id"],
        pieces="sort_array(collect_list(struct(`offset`, doc_id, ids)))",
    )
    ids_expr = "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids))"
    return sequences.selectExpr(
        "sequence_id",
        f"{ids_expr} AS ids",
        "pieces.offset AS offsets",
        "pieces.doc_id AS doc_ids",
    )
