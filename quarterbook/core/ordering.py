"""Row numbers, running totals and medians that avoid moving a large table or group into a single task.

``order_by`` is a list of sort terms such as ``"total DESC"`` or ``"uf NULLS LAST"``. It should end with a unique
key, which makes the result deterministic and lets tied values be split across partitions.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, desc

from quarterbook.core.frames import aggregate, with_columns
from quarterbook.core.joins import lookup_join
from quarterbook.core.workspace import checkpoint, materialize

SMALL_GROUP_ROWS = 10_000

_DIRECTIONS = {"": asc, "DESC": desc, "NULLS LAST": asc_nulls_last}


class _RunningSum(NamedTuple):
    """A SQL expression to sum, and the output column names for its running total and group total."""

    value: str
    running: str
    whole: str


def parse_sort_order(order_by: Sequence[str]) -> list[Column]:
    terms = (term.partition(" ") for term in order_by)
    return [_DIRECTIONS[direction](name) for name, _, direction in terms]


def top_k_rows(rows: DataFrame, order_by: Sequence[str], k: int) -> DataFrame:
    """Return the top ``k`` rows, numbered by ``pos``. Each task emits only its local top ``k``."""
    # The window only sees k rows. The constant partition key suppresses Spark's unpartitioned window warning.
    window = f"PARTITION BY spark_partition_id() * 0 ORDER BY {', '.join(order_by)}"
    return with_columns(
        rows.orderBy(parse_sort_order(order_by)).limit(k),
        pos=f"row_number() OVER ({window})",
    )


def top_k_per_group(
    rows: DataFrame, group: Sequence[str], order_by: Sequence[str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered by ``pos``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most ``k`` rows per task.
    """
    window = f"PARTITION BY {', '.join(group)} ORDER BY {', '.join(order_by)}"
    return with_columns(rows, pos=f"row_number() OVER ({window})").filter(f"pos <= {k}")


def first_per_group(
    rows: DataFrame, group: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group, with all its columns."""
    return top_k_per_group(rows, group, order_by, 1).drop("pos")


def with_global_row_number(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort the rows and prepend a 1-based row number, ``pos``. The output partitions preserve the sort order.

    Rows are numbered within each sorted partition, and only the partition sizes are collected to compute offsets.
    """
    sorted_df = rows.orderBy(parse_sort_order(order_by))
    # The generated id stores the row's index within its partition in the lower 33 bits and the partition id above.
    numbered_df = checkpoint(
        sorted_df.selectExpr("monotonically_increasing_id() AS pos", "*")
    )
    partition_sizes = dict(
        numbered_df.selectExpr("shiftright(pos, 33) AS slice")
        .groupBy("slice")
        .count()
        .collect()
    )
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[int(shiftright(pos, 33))]"
    return with_columns(numbered_df, pos=f"{offset_expr} + pos % {1 << 33}")


def _range_partitioned_running_sums(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    sums: list[_RunningSum],
) -> DataFrame:
    """Compute running sums over range partitions of the group and sort keys, so a skewed group spans many tasks.

    Windows run within each partition and are offset by the group's subtotals from preceding partitions. The
    partitioned data is materialized because range boundaries are sampled, and both reads must see the same ones.
    """
    partitioned_df = rows.repartitionByRange(*parse_sort_order([*group, *order_by]))
    # Wrap the group columns in a struct to make the join below null-safe.
    partitioned_df = materialize(
        with_columns(
            partitioned_df,
            _slice="spark_partition_id()",
            _group=f"struct({', '.join(group) or 0})",
        )
    )

    preceding_window = "PARTITION BY _group ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    subtotals_df = aggregate(
        partitioned_df,
        ["_group", "_slice"],
        **{f"_{s.running}": f"sum({s.value})" for s in sums},
    )
    offsets_df = subtotals_df.selectExpr(
        "_group",
        "_slice",
        *(
            f"coalesce(sum(_{s.running}) OVER ({preceding_window}), 0) AS {s.running}"
            for s in sums
        ),
        *(f"sum(_{s.running}) OVER (PARTITION BY _group) AS {s.whole}" for s in sums),
    )

    running_window = f"PARTITION BY _group, _slice ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
    running_exprs = {
        s.running: f"{s.running} + sum({s.value}) OVER ({running_window})" for s in sums
    }
    return with_columns(
        partitioned_df.join(offsets_df, ["_group", "_slice"]), **running_exprs
    ).drop("_group", "_slice")


def rank_within_groups(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Add ``pos`` and ``group_size``, plus ``running_weight`` and ``group_weight`` if ``weight`` is given.

    Group sizes are counted first, and a plain window is used only if no group exceeds ``SMALL_GROUP_ROWS``.
    """
    sums = [_RunningSum("1", "pos", "group_size")]
    if weight:
        sums.append(_RunningSum(weight, "running_weight", "group_weight"))
    if (
        not group
        or aggregate(rows, group, _size="count(*)")
        .filter(f"_size > {SMALL_GROUP_ROWS}")
        .count()
    ):
        return _range_partitioned_running_sums(rows, group, order_by, sums)
    group_window = f"PARTITION BY {', '.join(group)}"
    running_window = (
        f"{group_window} ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
    )
    running_df = with_columns(
        rows, **{s.running: f"sum({s.value}) OVER ({running_window})" for s in sums}
    )
    return with_columns(
        running_df, **{s.whole: f"sum({s.value}) OVER ({group_window})" for s in sums}
    )


def exact_median(rows: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Return each group's ``median`` and ``group_size``, averaging the two middle values for even-sized groups.

    Approximate percentiles with a guaranteed error give lower and upper bounds on the median. Clamping values
    to those bounds preserves the median and leaves only a few distinct values to sort.
    """
    bounds_df = aggregate(
        rows, group, bracket=f"percentile_approx({value}, array(0.49, 0.51), 1000)"
    )
    joined_df = lookup_join(rows.select(*group, value), materialize(bounds_df), group)
    clamped_df = with_columns(
        joined_df, clamped=f"least(greatest({value}, bracket[0]), bracket[1])"
    )
    counts_df = materialize(aggregate(clamped_df, [*group, "clamped"], n="count(*)"))
    ranked_df = rank_within_groups(counts_df, group, ["clamped"], weight="n")
    middle_df = ranked_df.filter(
        "2 * running_weight >= group_weight AND 2 * (running_weight - n) <= group_weight"
    )
    return aggregate(
        middle_df, group, median="avg(clamped)", group_size="max(group_weight)"
    )
