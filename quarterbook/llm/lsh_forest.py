"""MinHash signatures and an LSH forest over them (Bawa, Condie and Ganesan, 2005), stored as sorted tables.

Each tree takes its path from a different offset of the signature, and sorting the paths puts the leaves in order. A
*branch* is a run of paths that share a hash prefix. A small branch forms one candidate *region*. An oversized branch is
split at increasing depth until its regions are small, so each document is compared with its longest-common-prefix
neighbours.
"""

import math
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quarterbook.llm.words import mix_hashes

_HASH_BYTES = 2
_SHINGLE_BATCH_SIZE = 512


class Forest(NamedTuple):
    """LSH forest parameters.

    Branches are defined by a prefix of ``min_depth`` hashes. A document whose branch is oversized in at most
    ``spare_trees`` trees relies on the remaining trees to find its candidates.
    """

    n_trees: int
    min_depth: int
    max_depth: int = 10
    region_size: int = 32
    spare_trees: int = 2

    @classmethod
    def for_similarity(cls, threshold: float, miss_chance: float = 1e-5) -> "Forest":
        """Return the smallest forest in which a pair at the threshold almost always collides in over ``spare_trees`` trees."""
        depth = max(
            (depth for depth in range(1, 6) if threshold**depth >= 0.4), default=1
        )
        p_collision = threshold**depth
        n_spare = cls._field_defaults["spare_trees"]

        def miss_probability(n_trees: int) -> float:
            return sum(
                math.comb(n_trees, n)
                * p_collision**n
                * (1 - p_collision) ** (n_trees - n)
                for n in range(n_spare + 1)
            )

        return cls(
            next(
                n_trees
                for n_trees in count(n_spare + 1)
                if miss_probability(n_trees) <= miss_chance
            ),
            depth,
        )

    def hash_factors(self) -> np.ndarray:
        """Return an odd multiplier per signature hash, with extras so the last tree's path reaches ``max_depth``."""
        n_hashes = (self.n_trees - 1) * self.min_depth + self.max_depth
        return (
            mix_hashes(mix_hashes(np.arange(1, n_hashes + 1, dtype=np.uint64))).astype(
                np.uint32
            )
            | 1
        )


def signature(shingles: np.ndarray, factors: np.ndarray) -> bytes:
    """Compute the MinHash signature: 16 bits of the minimum shingle under each permutation defined by ``factors``."""
    values = shingles.astype(np.uint32) | 1
    minima = np.full(len(factors), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
        np.minimum(
            minima,
            np.multiply.outer(values[start : start + _SHINGLE_BATCH_SIZE], factors).min(
                axis=0
            ),
            out=minima,
        )
    return (minima >> 1).astype(np.uint16).tobytes()


def assign_regions(lcp: np.ndarray, forest: Forest) -> np.ndarray:
    """Assign region numbers to sorted paths, given each path's longest common prefix (LCP) with the previous one."""
    is_start = lcp < forest.min_depth
    for depth in range(forest.min_depth, forest.max_depth + 1):
        regions = is_start.cumsum()
        is_oversized = np.bincount(regions)[regions] > forest.region_size
        # Identical paths can only be split by row count.
        split_points = (
            lcp == depth
            if depth < forest.max_depth
            else np.arange(len(lcp)) % forest.region_size == 0
        )
        is_start |= is_oversized & split_points
    regions = is_start.cumsum()
    # Merge each singleton left by a split into the neighbour with the longer common prefix.
    next_lcp = np.append(lcp[1:], 0)
    is_singleton = (np.bincount(regions)[regions] == 1) & (
        np.maximum(lcp, next_lcp) >= forest.min_depth
    )
    return regions + is_singleton * np.where(next_lcp > lcp, 1, -1)


def _find_batch_regions(forest: Forest, batch: pa.RecordBatch) -> pa.RecordBatch:
    doc_ids = batch["doc_id"].to_numpy()
    # Column 0 is the tree index, so paths from different trees have a common prefix length of -1.
    paths = np.frombuffer(b"".join(batch["path"].to_pylist()), np.uint16).reshape(
        len(batch), -1
    )
    lcp = np.append(
        -1, np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(axis=1) - 1
    )
    branches = (lcp < forest.min_depth).cumsum()
    branch_sizes = np.bincount(branches)[branches]
    # The first and last branches may continue in an adjacent batch, so treat them as oversized.
    is_oversized = (
        (branch_sizes > forest.region_size)
        | (branches == branches[0])
        | (branches == branches[-1])
    )
    regions = assign_regions(lcp, forest)
    min_doc_ids = np.full(regions.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, regions, doc_ids)
    prefixes = pc.binary_slice(batch["path"], 0, (1 + forest.min_depth) * _HASH_BYTES)
    columns = {
        "doc_id": doc_ids,
        "region": min_doc_ids[regions],
        "crowded_branch": pc.if_else(is_oversized, prefixes, None),
    }
    return pa.record_batch(columns).filter((branch_sizes > 1) | is_oversized)


def find_candidate_regions(signatures: DataFrame, forest: Forest) -> DataFrame:
    """Return a document's ``region`` and ``crowded_branch`` for each tree in which it has neighbours.

    The input has ``doc_id`` and ``signature``. A region is identified by its smallest id, so the same documents form
    one region however many trees group them. ``crowded_branch`` is null where the region is the whole branch. Rows are
    range-partitioned with the id as the last sort key, so skewed branches are spread evenly across tasks.
    """
    start = f"1 + tree * {forest.min_depth * _HASH_BYTES}"
    length = forest.max_depth * _HASH_BYTES
    path_expr = (
        f"concat(unhex(lpad(hex(tree), 4, '0')), substr(signature, {start}, {length}))"
    )
    trees = signatures.selectExpr(
        "doc_id", "signature", f"explode(sequence(0, {forest.n_trees - 1})) AS tree"
    )
    partitioned = trees.selectExpr(f"{path_expr} AS path", "doc_id").repartitionByRange(
        "path", "doc_id"
    )

    def find_partition_regions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_find_batch_regions(forest, batch) for batch in batches)

    schema = "doc_id bigint, region bigint, crowded_branch binary"
    return partitioned.sortWithinPartitions("path", "doc_id").mapInArrow(
        find_partition_regions, schema
    )
