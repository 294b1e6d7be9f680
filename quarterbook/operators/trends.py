"""Expense time series per entity. Facts are aggregated by quarter first, so the number of quarters bounds each window."""

from pyspark.sql import DataFrame

from quarterbook.core.frames import with_columns
from quarterbook.core.joins import lookup_join
from quarterbook.core.ordering import exact_median
from quarterbook.core.workspace import materialize
from quarterbook.functions.money import TOTAL_TYPE, percent_change, ratio
from quarterbook.functions.periods import (
    PERIOD_COLUMNS,
    QUARTER_NUMBER,
    quarter_number_to_period_key,
)
from quarterbook.operators import registry
from quarterbook.operators.ledger import FILING_KEY
from quarterbook.operators.market import aggregate_quarterly_amounts

# Scales a median absolute deviation to a normal standard deviation (Iglewicz and Hoaglin, 1993).
MAD_SCALE = 0.6745

_ENTITY_WINDOW = "PARTITION BY registro_ans ORDER BY quarter"


def _lag_quarters_expr(column: str, num_quarters: int) -> str:
    """Return SQL that lags ``column`` by ``num_quarters`` calendar quarters per entity; null if that quarter is missing."""
    return f"max({column}) OVER ({_ENTITY_WINDOW} RANGE BETWEEN {num_quarters} PRECEDING AND {num_quarters} PRECEDING)"


def deaccumulate_ytd_expenses(facts: DataFrame) -> DataFrame:
    """Convert year-to-date amounts to quarterly amounts, and add the trailing four-quarter total and year-over-year growth."""
    quarterly_amount_expr = f"cast(IF(trimestre = 1, amount, amount - {_lag_quarters_expr('amount', 1)}) AS {TOTAL_TYPE})"
    trailing_window = f"OVER ({_ENTITY_WINDOW} RANGE 3 PRECEDING)"
    series = with_columns(
        with_columns(
            aggregate_quarterly_amounts(facts), own_amount=quarterly_amount_expr
        ),
        trailing_year=f"cast(IF(count(own_amount) {trailing_window} = 4, sum(own_amount) {trailing_window}, NULL) AS {TOTAL_TYPE})",
        base=_lag_quarters_expr("own_amount", 4),
    )
    growth_expr = f"{percent_change('base', 'own_amount')} AS growth_pct"
    return series.selectExpr(
        *FILING_KEY,
        "amount AS year_to_date",
        "own_amount",
        "trailing_year",
        growth_expr,
    )


def filing_gaps(facts: DataFrame) -> DataFrame:
    """Return each range of consecutive missing quarters between an entity's first quarter and the table's latest."""
    filed_quarters = facts.selectExpr("registro_ans", f"{QUARTER_NUMBER} AS quarter")
    latest_quarter = filed_quarters.selectExpr("coalesce(max(quarter), 0)").first()[0]
    intervals = with_columns(
        filed_quarters.distinct(), next_filed=f"lead(quarter) OVER ({_ENTITY_WINDOW})"
    )
    gaps = with_columns(
        intervals, gap_end=f"coalesce(next_filed - 1, {latest_quarter})"
    ).filter("gap_end > quarter")
    return gaps.selectExpr(
        "registro_ans",
        f"{quarter_number_to_period_key('quarter + 1')} AS from_period",
        f"{quarter_number_to_period_key('gap_end')} AS to_period",
        "gap_end - quarter AS n_quarters",
        "next_filed IS NOT NULL AS resumed",
    )


def peer_outliers(
    facts: DataFrame, entity_dim: DataFrame, threshold: float = 3.5, min_peers: int = 5
) -> DataFrame:
    """Return year-over-year changes whose absolute modified z-score within their business type and quarter exceeds ``threshold``."""
    peer_key = [*PERIOD_COLUMNS, "modalidade"]
    yoy_amounts = with_columns(
        aggregate_quarterly_amounts(facts).filter("amount > 0"),
        base=_lag_quarters_expr("amount", 4),
    ).filter("base > 0")
    enriched = registry.enrich_aggregates(yoy_amounts, entity_dim, ["modalidade"])
    yoy_ratios = materialize(
        enriched.selectExpr(
            "registro_ans", *peer_key, f"{ratio('amount', 'base')} AS ratio"
        )
    )

    log_ratios = with_columns(yoy_ratios, change="ln(ratio)")
    peer_medians = exact_median(log_ratios, peer_key, "change").filter(
        f"group_size >= {min_peers}"
    )
    ratios_with_median = lookup_join(
        log_ratios,
        materialize(peer_medians.selectExpr(*peer_key, "median AS centre")),
        peer_key,
        "inner",
    )
    peer_mads = exact_median(
        with_columns(ratios_with_median, distance="abs(change - centre)"),
        peer_key,
        "distance",
    )
    ratios_with_mad = lookup_join(
        ratios_with_median,
        materialize(peer_mads.filter("median > 0")),
        peer_key,
        "inner",
    )
    scored = with_columns(
        ratios_with_mad, score=f"{MAD_SCALE}D * (change - centre) / median"
    )
    return scored.filter(f"abs(score) > {threshold}").selectExpr(
        *FILING_KEY, "modalidade", "ratio", "score"
    )
