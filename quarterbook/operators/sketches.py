"""Approximate ledger statistics using fixed-size sketches that can be merged across tasks and quarters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quarterbook.core.frames import aggregate, with_columns
from quarterbook.functions.money import AMOUNT_TYPE
from quarterbook.functions.periods import PERIOD_COLUMNS
from quarterbook.functions.text import strip_whitespace
from quarterbook.operators import ledger

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14
# A KLL sketch of this size has a worst-case rank error of about 0.02%.
KLL_SIZE = 16_384
# With this many counters, an item's count error is below 0.035% of the total row count.
FREQUENT_ITEM_COUNTERS = 10_000


def _build_partial_sketches(
    df: DataFrame, group_by: Sequence[str], **agg_exprs: str
) -> DataFrame:
    """Pre-aggregate per group and batch of 512 input partitions, leaving the final merge to the caller.

    Sketches are large, and merging those of every input partition at once would overload a single task.
    """
    return aggregate(
        with_columns(df, bundle="spark_partition_id() div 512"),
        [*group_by, "bundle"],
        **agg_exprs,
    )


def filer_sketches(lines: DataFrame) -> DataFrame:
    """Return each quarter's line count and HyperLogLog sketches of its distinct entities and entity-account pairs."""
    partial_sketches = _build_partial_sketches(
        ledger.filter_with_period(ledger.keyed(lines)),
        PERIOD_COLUMNS,
        lines="count(*)",
        entities=f"hll_sketch_agg(xxhash64(registro_ans), {HLL_PRECISION})",
        accounts=f"hll_sketch_agg(xxhash64(registro_ans, account), {HLL_PRECISION})",
    )
    return aggregate(
        partial_sketches,
        PERIOD_COLUMNS,
        lines="sum(lines)",
        entities="hll_union_agg(entities)",
        accounts="hll_union_agg(accounts)",
    )


def estimate_distinct_filers(sketches: DataFrame) -> DataFrame:
    """Roll up ``filer_sketches`` into distinct count estimates per quarter, per year and overall, without a ledger scan."""
    return sketches.rollup(*PERIOD_COLUMNS).agg(
        expr("sum(lines) AS n_lines"),
        expr("hll_sketch_estimate(hll_union_agg(entities)) AS approx_entities"),
        expr("hll_sketch_estimate(hll_union_agg(accounts)) AS approx_accounts"),
    )


def estimate_amount_quantiles(
    claims: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate amount percentiles per quarter. The sketch stores integer cents, so each result is an actual filed amount."""
    ranks = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    sketch_expr = f"kll_sketch_agg_bigint(bigint(amount * 100), {KLL_SIZE})"
    partial_sketches = _build_partial_sketches(
        claims, PERIOD_COLUMNS, lines="count(*)", sketch=sketch_expr
    )
    quantiles_expr = f"kll_sketch_get_quantile_bigint(kll_merge_agg_bigint(sketch, {KLL_SIZE}), array({ranks}))"
    quarterly_quantiles = aggregate(
        partial_sketches, PERIOD_COLUMNS, n_lines="sum(lines)", cents=quantiles_expr
    )
    explode_expr = f"explode(map_from_arrays(array({', '.join(map(str, percentiles))}), cents)) AS (percentile, value)"
    return quarterly_quantiles.selectExpr(
        *PERIOD_COLUMNS, "n_lines", explode_expr
    ).selectExpr(
        *PERIOD_COLUMNS,
        "percentile",
        "n_lines",
        f"cast(value * 0.01 AS {AMOUNT_TYPE}) AS amount",
    )


def find_heavy_hitters(
    lines: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return the trimmed values of ``columns`` that occur in at least ``min_share`` of all lines.

    Values slightly below ``min_share`` may also be included.
    """
    cutoff = 0.95 * min_share
    stack_args = ", ".join(
        f"'{column}', {strip_whitespace(column)}" for column in columns
    )
    unpivoted = lines.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (field, value)"
    )
    sketch_expr = f"approx_top_k_accumulate(value, {FREQUENT_ITEM_COUNTERS})"
    partial_sketches = _build_partial_sketches(
        unpivoted, ["field"], lines="count(*)", sketch=sketch_expr
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {FREQUENT_ITEM_COUNTERS}), {int(1 / cutoff) + 2})"
    top_k_by_field = aggregate(
        partial_sketches, ["field"], total_lines="sum(lines)", items=top_k_expr
    )
    item_counts = top_k_by_field.selectExpr(
        "field", "inline(items) AS (item, approx_lines)", "total_lines"
    )
    return item_counts.filter(
        f"item IS NOT NULL AND approx_lines >= total_lines * {cutoff}D"
    )
