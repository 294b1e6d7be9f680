"""Data quality audits of the ledger: amount reconciliation, duplicates and mismatches with the registry.

Lines are aggregated per entity before they are joined to the registry, so no join here is skewed by a hot key.
"""

from pyspark.sql import DataFrame

from quarterbook.core.frames import aggregate, with_columns_no_pushdown, with_columns
from quarterbook.core.joins import lookup_join
from quarterbook.core.workspace import materialize
from quarterbook.functions.money import TOTAL_TYPE, parse_ledger_amount, total
from quarterbook.functions.periods import (
    HAS_PERIOD,
    PERIOD_COLUMNS,
    QUARTER_END,
    QUARTER_START,
    parse_date,
)
from quarterbook.functions.text import contains_claims_keyword
from quarterbook.operators import ledger, registry
from quarterbook.operators.ledger import FILING_KEY

# Labels for the registry's sales region codes.
SALES_REGION_LABELS = {
    "1": "national",
    "2": "state_group",
    "3": "single_state",
    "4": "capital",
    "5": "town_group",
    "6": "other_town",
}


def summarize_line_outcomes(lines_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Total the lines and amounts per archive and outcome: the first drop reason, else ``orphan`` or ``matched``."""
    parsed_df = with_columns_no_pushdown(
        ledger.with_period(ledger.with_keys(lines_df)),
        amount=parse_ledger_amount("vl_saldo_final"),
    )
    drop_reason_expr = f"""CASE WHEN NOT {HAS_PERIOD} THEN 'undated'
                       WHEN NOT {contains_claims_keyword("descricao")} THEN 'not_claims'
                       WHEN amount IS NULL THEN 'no_amount'
                       WHEN amount = 0 THEN 'zero' END"""
    # Dropped lines need no registry lookup, so null their join key to aggregate them by archive and reason only.
    classified_df = with_columns(
        with_columns_no_pushdown(parsed_df, dropped=drop_reason_expr),
        registro_ans="IF(dropped IS NULL, registro_ans, NULL)",
    )
    totals_df = aggregate(
        classified_df,
        ["archive_name", "dropped", "registro_ans"],
        n_lines="count(*)",
        amount="sum(amount)",
    )
    joined_df = totals_df.join(
        registry.get_registered_keys(registry_df), "registro_ans", "left"
    )
    outcomes_df = with_columns(
        joined_df, outcome="coalesce(dropped, IF(matched, 'matched', 'orphan'))"
    )
    return aggregate(
        outcomes_df,
        ["archive_name", "outcome"],
        n_lines="sum(n_lines)",
        amount=total("amount"),
    )


def find_duplicate_accounts(lines_df: DataFrame) -> DataFrame:
    """Find accounts that an entity has more than once in an archive, with the ``excess`` amount of the duplicates.

    Counting key hashes finds the few candidates while shuffling a single column; only their lines are compared.
    """
    key_columns = ["archive_name", "registro_ans", "account"]
    keyed_df = ledger.keyed(lines_df).selectExpr(
        *key_columns, "landed_at", "member_name", "row_pos", "vl_saldo_final"
    )
    hashed_df = with_columns(keyed_df, key_hash=f"xxhash64({', '.join(key_columns)})")
    duplicate_hashes_df = materialize(
        aggregate(hashed_df, ["key_hash"], n="count(*)").filter("n > 1").drop("n")
    )
    candidates_df = with_columns(
        lookup_join(hashed_df, duplicate_hashes_df, ["key_hash"], "semi"),
        closing=parse_ledger_amount("vl_saldo_final"),
    )
    counts_df = aggregate(
        candidates_df,
        key_columns,
        n_lines="count(*)",
        n_positions="count(DISTINCT member_name, row_pos)",
        n_amounts="count(DISTINCT closing)",
        amount=total("closing"),
        first_amount="min_by(coalesce(closing, 0), struct(landed_at, member_name, row_pos))",
    )
    return with_columns(
        counts_df.filter("n_lines > 1"),
        kind="CASE WHEN n_amounts > 1 THEN 'conflicting' WHEN n_positions = 1 THEN 'redelivered' ELSE 'retyped' END",
        excess=f"cast(amount - first_amount AS {TOTAL_TYPE})",
    ).drop("amount", "first_amount")


def find_restatements(claims_df: DataFrame) -> DataFrame:
    """Find filings with claims in several archives, with their first and last versions and the superseded amount."""
    keyed_df = claims_df.filter("registro_ans IS NOT NULL")
    versions_df = aggregate(
        keyed_df,
        [*FILING_KEY, "archive_name"],
        landed_at="max(landed_at)",
        amount=total("amount"),
    )
    version_struct = "struct(landed_at, archive_name, amount)"
    filings_df = aggregate(
        versions_df,
        FILING_KEY,
        n_editions="count(*)",
        oldest=f"min({version_struct})",
        newest=f"max({version_struct})",
        amount=total("amount"),
    )
    return filings_df.filter("n_editions > 1").selectExpr(
        *FILING_KEY,
        "n_editions",
        "oldest.archive_name AS first_archive",
        "oldest.amount AS first_amount",
        "newest.archive_name AS last_archive",
        "newest.amount AS last_amount",
        f"cast(newest.amount - oldest.amount AS {TOTAL_TYPE}) AS difference",
        f"cast(amount - newest.amount AS {TOTAL_TYPE}) AS superseded_amount",
    )


def check_archive_dates(lines_df: DataFrame) -> DataFrame:
    """Compare the period in each archive's name with the quarter that most of its dates fall in."""
    date_counts_df = with_columns(
        aggregate(lines_df, ["archive_name", "data_ref"], n="count(*)"),
        day=parse_date("data_ref"),
    )
    date_parts_df = with_columns(
        date_counts_df, day_year="year(day)", day_quarter="quarter(day)"
    )
    quarter_counts_df = ledger.with_period(
        aggregate(
            date_parts_df, ["archive_name", "day_year", "day_quarter"], n="sum(n)"
        )
    )
    archives_df = aggregate(
        with_columns(
            quarter_counts_df,
            agrees="coalesce(day_year = ano AND day_quarter = trimestre, false)",
        ),
        ["archive_name"],
        n_lines="sum(n)",
        n_no_date="sum(IF(day_year IS NULL, n, 0))",
        n_agree="sum(IF(agrees, n, 0))",
        likely="max(struct(n, day_year, day_quarter, agrees)) FILTER (WHERE day_year IS NOT NULL)",
    )
    return with_columns(
        archives_df,
        likely_ano="likely.day_year",
        likely_trimestre="likely.day_quarter",
        suspect="coalesce(NOT likely.agrees, false)",
    ).drop("likely")


def match_orphan_keys(filing_totals_df: DataFrame, entities_df: DataFrame) -> DataFrame:
    """Match unregistered keys from ``ledger.aggregate_claims_by_filing`` to entities, ignoring leading zeros."""
    key_totals_df = aggregate(
        filing_totals_df,
        ["registro_ans"],
        n_lines="sum(n_lines)",
        n_quarters="count(*)",
        amount=total("amount"),
    )
    unpadded_expr = "trim(LEADING '0' FROM registro_ans)"
    orphans_df = with_columns(
        key_totals_df.join(entities_df, "registro_ans", "anti"), unpadded=unpadded_expr
    )
    file_order = f"struct({', '.join(registry.FILE_ORDER)})"
    candidates_df = aggregate(
        with_columns(entities_df, unpadded=unpadded_expr),
        ["unpadded"],
        n_candidates="count(*)",
        suggested_key=f"min_by(registro_ans, {file_order})",
        suggested_name=f"min_by(razao_social, {file_order})",
    )
    return (
        orphans_df.join(candidates_df, "unpadded", "left")
        .drop("unpadded")
        .fillna({"n_candidates": 0})
    )


def find_filings_outside_registration(
    filing_totals_df: DataFrame, entities_df: DataFrame
) -> DataFrame:
    """Find filings for a quarter that ended before the entity was registered or began after it was cancelled."""
    registration_dates_df = registry.with_dates(entities_df).select(
        "registro_ans", "registered_on", "cancelled_on"
    )
    before_registration = f"{QUARTER_END} < registered_on"
    after_cancellation = f"{QUARTER_START} > cancelled_on"
    return (
        filing_totals_df.join(registration_dates_df, "registro_ans")
        .filter(f"{before_registration} OR {after_cancellation}")
        .selectExpr(
            *FILING_KEY,
            f"IF({before_registration}, 'before_registration', 'after_cancellation') AS finding",
            f"IF({before_registration}, registered_on, cancelled_on) AS boundary",
            "amount",
        )
    )


def aggregate_claims_by_sales_region(
    filing_totals_df: DataFrame, entities_df: DataFrame
) -> DataFrame:
    """Sum claims per quarter and sales region, with a subtotal for cancelled entities."""
    label_cases = " ".join(
        f"WHEN '{code}' THEN '{label}'" for code, label in SALES_REGION_LABELS.items()
    )
    regions_df = entities_df.select(
        "registro_ans", "regiao_de_comercializacao", "file_rank"
    )
    joined_df = filing_totals_df.join(regions_df, "registro_ans", "left")
    return aggregate(
        with_columns(
            joined_df,
            reach=f"CASE regiao_de_comercializacao {label_cases} ELSE 'unknown' END",
        ),
        [*PERIOD_COLUMNS, "reach"],
        n_entities="count(registro_ans)",
        total=total("amount"),
        cancelled_total=total("amount", where=registry.IS_CANCELLED),
    )
