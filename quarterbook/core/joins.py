"""An equi-join that handles data skew by broadcasting the lookup table or salting hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from quarterbook.core.frames import with_columns, estimate_size_bytes

# Any key beyond this limit holds under 0.5% of the rows; adaptive query execution (AQE) handles the remaining skew.
MAX_HOT_KEYS = 200
_SAMPLE_BYTES = 1 << 20


def _find_hot_key_hashes(
    df: DataFrame, key_hash_expr: str, num_partitions: int
) -> list[int]:
    """Sample ``df`` and return the hashes of keys that each fill over half an average shuffle partition."""
    fraction = min(max(_SAMPLE_BYTES / max(estimate_size_bytes(df), 1), 0.01), 1.0)
    counts_df = (
        df.sample(fraction, seed=0)
        .selectExpr(f"{key_hash_expr} AS key")
        .rollup("key")
        .count()
    )
    top_key_counts = dict(counts_df.orderBy(desc("count")).take(MAX_HOT_KEYS + 1))
    sample_size = top_key_counts.pop(None, 0)
    return [
        key
        for key, count in top_key_counts.items()
        if count * 2 * num_partitions > sample_size
    ]


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    salt_from: str = "*",
    table_bytes: int = 0,
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df`` with an ``inner``, ``left``, ``semi`` or ``anti`` join.

    A lookup table within the session's broadcast threshold is broadcast, so ``df`` is not shuffled. Otherwise,
    hot keys are salted across all shuffle partitions and the matching lookup rows are replicated for each
    salt. Hot key detection scans ``df`` a second time, so materialize it first if it is expensive to compute.
    Set ``salt_from`` to a column that varies within a key to avoid reading every column. Pass
    ``table_bytes`` when the lookup table is much larger in memory than its compressed files suggest.
    """
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    if (
        max(estimate_size_bytes(lookup_df), table_bytes)
        <= sql_conf.autoBroadcastJoinThreshold()
    ):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    if table_bytes:
        lookup_df = lookup_df.hint("merge")

    num_partitions = sql_conf.numShufflePartitions()
    key_hash_expr = f"xxhash64({', '.join(join_keys)})"
    hot_hashes_sql = ", ".join(
        f"{value}L" for value in _find_hot_key_hashes(df, key_hash_expr, num_partitions)
    )
    if not hot_hashes_sql:
        return df.join(lookup_df, list(join_keys), how)
    num_salts_expr = f"IF({key_hash_expr} IN ({hot_hashes_sql}), {num_partitions}, 1)"
    # Derive the salt from the row's content so that partitioning is deterministic across task retries. Exact
    # duplicates share a salt, but AQE can split their partitions because both sides come directly from a shuffle.
    salted_df = with_columns(
        df, _salt=f"int(pmod(xxhash64({salt_from}), {num_salts_expr}))"
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {num_salts_expr} - 1)) AS _salt"
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")
