"""Rank filings for audit by how anomalous their balances are.

Each balance is compared with the same entity's balances for that account in other quarters. For each business
type and account family, the model estimates the typical deviation from those balances, and how often an account
that is usually positive, negative, zero or unreadable has a balance of another kind.
"""

from pyspark.sql import DataFrame

from quarterbook.core.frames import aggregate, with_columns
from quarterbook.core.joins import lookup_join
from quarterbook.core.ordering import with_global_row_number
from quarterbook.operators import registry
from quarterbook.operators.ledger import FILING_KEY

PEER_GROUP_COLUMNS = ("modalidade", "family", "habit")
BALANCE_KINDS = ("positive", "negative", "zero", "unreadable")
# Spreads are on a log scale; this floor keeps a family of near-constant balances from inflating small changes.
MIN_SPREAD = 0.05
# Deviations are clipped to this value during fitting, so that outliers don't inflate the estimated spread.
MAX_TYPICAL_DEVIATION = 0.5


def compute_balance_deviations(
    balances_df: DataFrame, entities_df: DataFrame
) -> DataFrame:
    """Compute each balance's ``kind``, its account's most common kind (``habit``) and log deviation (``departure``).

    The deviation is measured from whichever is closest of the previous quarter, the next quarter and the median,
    so that steady growth is not flagged as an anomaly.
    """
    # Income and expenses are year-to-date amounts, so normalise them by the number of elapsed quarters.
    level_expr = "ln(abs(double(nullif(closing, 0))) / IF(left(account, 1) IN ('3', '4'), trimestre, 1))"
    kind_expr = "CASE sign(closing) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' WHEN 0 THEN 'zero' ELSE 'unreadable' END"
    # An entity has one balance per account and quarter, so window size is bounded by the number of quarters.
    account_window = "PARTITION BY registro_ans, account ORDER BY ano, trimestre"
    unbounded_window = (
        f"{account_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    windowed_df = with_columns(
        with_columns(balances_df, level=level_expr, kind=kind_expr),
        since=f"level - lag(level) OVER ({account_window})",
        until=f"level - lead(level) OVER ({account_window})",
        overall="level - median(level) OVER (PARTITION BY registro_ans, account)",
        **{
            f"n_{kind}": f"count_if(kind = '{kind}') OVER ({unbounded_window})"
            for kind in BALANCE_KINDS
        },
    )
    deviation_expr = """CASE least(abs(since), abs(until), abs(overall))
                 WHEN abs(since) THEN since WHEN abs(until) THEN until ELSE overall END"""
    count_columns = ", ".join(f"n_{kind}" for kind in BALANCE_KINDS)
    mode_cases = " ".join(f"WHEN n_{kind} THEN '{kind}'" for kind in BALANCE_KINDS)
    deviations_df = windowed_df.selectExpr(
        *FILING_KEY,
        "account",
        "closing",
        "left(account, 3) AS family",
        "kind",
        f"CASE greatest({count_columns}) {mode_cases} END AS habit",
        f"{deviation_expr} AS departure",
    )
    return registry.enrich_lines(deviations_df, entities_df, ["modalidade"]).drop(
        "matched"
    )


def ordinary_balances(
    deviations_df: DataFrame, max_deviation: float = MAX_TYPICAL_DEVIATION
) -> DataFrame:
    """Fit the model per peer group: the mean clipped deviation, its spread and the smoothed share of each kind."""
    share_entries = ", ".join(
        f"'{kind}', (count_if(kind = '{kind}') + 1) / (count(*) + 1)"
        for kind in BALANCE_KINDS
    )
    clipped_expr = f"sign(departure) * least(abs(departure), {max_deviation}D)"
    spread_expr = f"greatest(avg(abs({clipped_expr})), {MIN_SPREAD}D)"
    return aggregate(
        deviations_df,
        PEER_GROUP_COLUMNS,
        centre=f"avg({clipped_expr})",
        spread=spread_expr,
        shares=f"map({share_entries})",
    )


def rank_filings_by_anomaly(deviations_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Rank filings by descending anomaly score, each with its most anomalous account and that account's ``finding``.

    A balance's odds are the inverse of its kind's share, times a heavy-tailed penalty on its deviation. The
    ``score`` is the log of the filing's mean odds, so a filing is not penalised for having many accounts.
    """
    scored_df = with_columns(
        lookup_join(deviations_df, model_df, PEER_GROUP_COLUMNS),
        size_odds="1 + coalesce(pow((departure - centre) / spread, 2), 0)",
        kind_odds="1 / coalesce(shares[kind], 1)",
    )
    finding_expr = "CASE WHEN kind_odds >= size_odds THEN kind WHEN departure > centre THEN 'too_large' ELSE 'too_small' END"
    filings_df = aggregate(
        with_columns(
            scored_df,
            odds="size_odds * kind_odds",
            finding=f"nullif({finding_expr}, 'positive')",
        ),
        [*FILING_KEY, "modalidade"],
        score="ln(avg(odds))",
        n_accounts="count(*)",
        oddest="max(struct(odds, account, closing, finding))",
    )
    flattened_df = with_columns(
        filings_df,
        account="oddest.account",
        closing="oddest.closing",
        finding="oddest.finding",
    )
    return with_global_row_number(
        flattened_df.drop("oddest"), ["score DESC", *FILING_KEY]
    )
