"""Quarterly market benchmarks that are robust to very large entities, data entry errors and entity turnover.

Spark aggregates the facts to a few statistics per quarter or pair of quarters. Only those are collected and
solved on the driver, so the collected size depends on the number of quarters, not the number of facts.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from quarterbook.core.frames import aggregate, with_columns, create_local_df
from quarterbook.core.workspace import materialize
from quarterbook.functions.periods import QUARTER_NUMBER
from quarterbook.operators.market import aggregate_quarterly_amounts

# Cents are split into high and low parts before squaring, so that no product overflows a bigint.
_SPLIT_BASE = 10**8


class _Moments(NamedTuple):
    """Exact count, sum and sum of squares of a set of amounts in cents."""

    n: int
    total: int
    squares: int

    @property
    def scaled_variance(self) -> int:
        """The population variance times ``n`` squared."""
        return self.n * self.squares - self.total**2

    def within(self, n_stddevs: int) -> tuple[int, int]:
        """Return the inclusive bounds, in cents, of the range within ``n_stddevs`` standard deviations of the mean."""
        scaled_margin = math.isqrt(n_stddevs**2 * self.scaled_variance)
        return (
            -((scaled_margin - self.total) // self.n),
            (self.total + scaled_margin) // self.n,
        )


def _quarter_to_period(quarter: int) -> tuple[int, int]:
    return quarter // 4, quarter % 4 + 1


def _compute_moments(amounts_df: DataFrame) -> dict[int, _Moments]:
    split_df = with_columns(
        amounts_df, high=f"cents div {_SPLIT_BASE}", low=f"cents % {_SPLIT_BASE}"
    )
    terms = {
        "total": "cents",
        "highs": "high * high",
        "mixed": "high * low",
        "lows": "low * low",
    }
    sum_exprs = {
        name: f"sum(cast({term} AS decimal(18,0)))" for name, term in terms.items()
    }
    return {
        quarter: _Moments(
            n,
            int(cents),
            int(high_squares) * _SPLIT_BASE**2
            + 2 * int(cross_products) * _SPLIT_BASE
            + int(low_squares),
        )
        for quarter, n, cents, high_squares, cross_products, low_squares in aggregate(
            split_df, ["quarter"], n="count(*)", **sum_exprs
        ).collect()
    }


def compute_trimmed_means(
    facts_df: DataFrame, n_stddevs: int = 3, max_passes: int = 10
) -> DataFrame:
    """Compute each quarter's mean and standard deviation after iterative sigma clipping at ``n_stddevs``.

    The retained amounts always form a contiguous range, so each pass aggregates only the few newly excluded
    facts and subtracts their moments. Integer arithmetic keeps comparisons at the boundary exact.
    """
    spark = facts_df.sparkSession
    amounts_df = facts_df.selectExpr(
        f"{QUARTER_NUMBER} AS quarter", "bigint(valor_despesas * 100) AS cents"
    ).persist()
    try:
        initial_moments = _compute_moments(amounts_df)
        trimmed_moments = dict(initial_moments)
        pass_counts = dict.fromkeys(initial_moments, 0)
        bounds = dict.fromkeys(initial_moments, (-(2**63), 2**63 - 1))
        unconverged_quarters = list(initial_moments)
        for _ in range(max_passes):
            if not unconverged_quarters:
                break
            bound_rows = []
            for quarter in unconverged_quarters:
                (old_low, old_high), (low, high) = bounds[quarter], trimmed_moments[
                    quarter
                ].within(n_stddevs)
                bounds[quarter] = max(low, old_low), min(high, old_high)
                bound_rows.append((quarter, old_low, old_high, *bounds[quarter]))
            bounds_df = create_local_df(
                spark,
                bound_rows,
                "quarter int, old_low long, old_high long, new_low long, new_high long",
            )
            is_new_outlier = "cents BETWEEN old_low AND old_high AND cents NOT BETWEEN new_low AND new_high"
            outlier_moments = _compute_moments(
                amounts_df.join(broadcast(bounds_df), "quarter").filter(is_new_outlier)
            )
            for quarter, removed in outlier_moments.items():
                trimmed_moments[quarter] = _Moments(
                    *(
                        current - delta
                        for current, delta in zip(trimmed_moments[quarter], removed)
                    )
                )
                pass_counts[quarter] += 1
            unconverged_quarters = list(outlier_moments)
    finally:
        amounts_df.unpersist()

    rows = [
        (
            *_quarter_to_period(quarter),
            initial_moments[quarter].n,
            moments.n,
            pass_counts[quarter],
            moments.total / (100 * moments.n),
            math.sqrt(moments.scaled_variance) / (100 * moments.n),
        )
        for quarter, moments in sorted(trimmed_moments.items())
    ]
    base_schema = "ano int, trimestre int, n_facts long, n_kept long, rounds int"
    return create_local_df(
        spark, rows, f"{base_schema}, trimmed_mean double, trimmed_deviation double"
    )


def _build_normal_equations(
    observations_df: DataFrame, quarters: list[int]
) -> np.ndarray:
    """Build the least-squares normal equations for the quarter effects, with entity fixed effects removed.

    Returns an augmented matrix with one row per quarter and the right-hand side in the last column.
    """
    n_quarters = len(quarters)

    def accumulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        system = np.zeros((n_quarters, n_quarters + 1))
        for batch in batches:
            observations = batch["series"].flatten()
            lengths = batch["series"].value_lengths().to_numpy()
            entity_idx = np.repeat(np.arange(batch.num_rows), lengths)
            quarter_idx = np.searchsorted(quarters, observations.field("quarter"))
            log_amounts = observations.field("level").to_numpy()
            incidence = np.zeros((batch.num_rows, n_quarters))
            incidence[entity_idx, quarter_idx] = 1
            system[:, :n_quarters] += np.diag(incidence.sum(axis=0)) - incidence.T @ (
                incidence / lengths[:, None]
            )
            system[:, n_quarters] += np.bincount(
                quarter_idx,
                log_amounts
                - (np.bincount(entity_idx, log_amounts) / lengths)[entity_idx],
                n_quarters,
            )
        nonzero_idx = np.flatnonzero(system)
        yield pa.record_batch(
            {"cell": nonzero_idx, "value": system.ravel()[nonzero_idx]}
        )

    series_df = aggregate(
        observations_df, ["registro_ans"], series="collect_list(struct(quarter, level))"
    )
    partial_sums_df = series_df.select("series").mapInArrow(
        accumulate_partition, "cell long, value double"
    )
    system = np.zeros((n_quarters, n_quarters + 1))
    for flat_idx, value in aggregate(
        partial_sums_df, ["cell"], value="sum(value)"
    ).collect():
        system.flat[flat_idx] = value
    return system


def _find_connected_quarters(coefficients: np.ndarray) -> np.ndarray:
    """Return the indices of the later quarters that are transitively connected to the first by shared entities."""
    connected = np.arange(len(coefficients)) == 0
    while (
        expanded := connected | coefficients[connected].any(axis=0)
    ).sum() > connected.sum():
        connected = expanded
    return np.flatnonzero(connected)[1:]


def expense_index(facts_df: DataFrame) -> DataFrame:
    """Compute a like-for-like index (first quarter = 100) from ``ln(amount) = entity effect + quarter effect``."""
    positive_df = aggregate_quarterly_amounts(facts_df).filter("amount > 0")
    observations_df = materialize(
        positive_df.selectExpr("registro_ans", "quarter", "ln(amount) AS level")
    )
    entity_counts = dict(
        sorted(aggregate(observations_df, ["quarter"], n="count(*)").collect())
    )
    quarter_effects = {0: 0.0}
    if len(entity_counts) > 1:
        system = _build_normal_equations(observations_df, list(entity_counts))
        connected_idx = _find_connected_quarters(system[:, :-1])
        quarter_effects |= zip(
            connected_idx,
            np.linalg.solve(
                system[np.ix_(connected_idx, connected_idx)], system[connected_idx, -1]
            ),
        )
    rows = [
        (
            *_quarter_to_period(quarter),
            n_entities,
            100 * math.exp(quarter_effects[idx]) if idx in quarter_effects else None,
        )
        for idx, (quarter, n_entities) in enumerate(entity_counts.items())
    ]
    return create_local_df(
        facts_df.sparkSession,
        rows,
        "ano int, trimestre int, n_entities long, expense_index double",
    )
