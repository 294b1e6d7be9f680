"""Deterministically shuffle rows into equal-sized shards using only SQL functions.

Rows are indexed in key order, and a keyed Feistel network permutes the indices (Black and Rogaway, 2002). Shard and
slot are derived from the permuted index by division, so they depend only on the row index, the row count and the seed.
Changing the seed does not require reindexing.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from quarterbook.core.frames import with_columns
from quarterbook.llm.corpus import unnest_columns, nest_columns, assign_row_ids

_FEISTEL_ROUNDS = 8


def permute_index(index_expr: str, n_rows: int, seed: int) -> str:
    """Return a SQL expression that maps ``index_expr`` through a seeded permutation of ``0 .. n_rows - 1``.

    The network's domain is the smallest perfect square that covers all rows. Out-of-range results are permuted again
    (cycle walking). A cycle visits each unused index at most once, so the number of unused indices bounds the walk.
    """
    radix = math.isqrt(max(n_rows - 1, 0)) + 1
    n_unused = radix * radix - n_rows

    def build_feistel(input_expr: str) -> str:
        left = f"(halves div {radix}L)"
        right = f"(halves % {radix}L)"
        mixed = f"({left} + pmod(xxhash64({seed}L, round_no, {right}), {radix}L)) % {radix}L"
        return f"aggregate(sequence(1, {_FEISTEL_ROUNDS}), {input_expr}, (halves, round_no) -> {right} * {radix}L + {mixed})"

    step = f"IF(walker < {n_rows}L, walker, {build_feistel('walker')})"
    cycle_walk = (
        f"aggregate(sequence(0, {n_unused}), image, (walker, step_no) -> {step})"
    )
    return f"transform(array({build_feistel(f'bigint({index_expr})')}), image -> IF(image < {n_rows}L, image, {cycle_walk}))[0]"


def assign_shards(
    df: DataFrame, n_shards: int, seed: int = 0, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add a zero-based ``shard`` and a ``slot``, contiguous from 0 per shard. Shard sizes differ by at most one row.

    The result depends on the values of ``keys`` and on the seed, not on how the input is stored or partitioned. Null
    keys sort first. Rows with equal keys, including duplicate rows, get distinct positions in an unspecified relative
    order. Other columns pass through regardless of their contents, except that an existing ``shard`` or ``slot`` is
    overwritten. Empty input gives an empty result.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    key_columns = {f"key_{index}": key for index, key in enumerate(keys)}
    indexed, positions = assign_row_ids(
        nest_columns(df, **key_columns), list(key_columns)
    )
    permuted = positions.selectExpr(
        "row_id", f"{permute_index('pos - 1', indexed.count(), seed)} AS place"
    )
    sharded = with_columns(
        indexed.join(permuted, "row_id"),
        shard=f"int(place % {n_shards})",
        slot=f"place div {n_shards}",
    )
    return unnest_columns(sharded, "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``. Reading a shard's files in name order gives slot order.

    Rows are range-partitioned by shard and slot, so a single shard can span many tasks.
    """
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
