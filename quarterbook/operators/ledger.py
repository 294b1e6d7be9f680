"""Clean extracted ledger lines: parse periods, keys and amounts, select claims and derive current account balances."""

from pyspark.sql import DataFrame

from quarterbook.core.frames import aggregate, with_columns_no_pushdown, with_columns
from quarterbook.core.joins import lookup_join
from quarterbook.core.ordering import first_per_group
from quarterbook.core.workspace import materialize
from quarterbook.functions.money import parse_ledger_amount, total
from quarterbook.functions.periods import (
    HAS_PERIOD,
    PERIOD_COLUMNS,
    extract_quarter,
    extract_year,
)
from quarterbook.functions.text import contains_claims_keyword, strip_whitespace

# A filing is one entity's report for one quarter.
FILING_KEY = ("registro_ans", *PERIOD_COLUMNS)


def with_period(df: DataFrame, filename_col: str = "archive_name") -> DataFrame:
    """Add ``ano`` and ``trimestre`` parsed from the file name; either may be null."""
    return with_columns_no_pushdown(
        df, ano=extract_year(filename_col), trimestre=extract_quarter(filename_col)
    )


def filter_with_period(df: DataFrame, filename_col: str = "archive_name") -> DataFrame:
    """Add the period columns and keep the rows whose file name contains both year and quarter."""
    return with_period(df, filename_col).filter(HAS_PERIOD)


def with_keys(lines: DataFrame) -> DataFrame:
    """Add ``registro_ans`` and ``account``. Both remain strings, so leading zeros are significant."""
    return with_columns(
        lines,
        registro_ans=strip_whitespace("reg_ans"),
        account=strip_whitespace("cd_conta_contabil"),
    )


def keyed(lines: DataFrame) -> DataFrame:
    """Keep the lines with a non-null entity id and account, and add the key columns."""
    return with_keys(
        lines.filter("reg_ans IS NOT NULL AND cd_conta_contabil IS NOT NULL")
    )


def with_balances(lines: DataFrame) -> DataFrame:
    """Parse the ``opening`` and ``closing`` amounts, and set ``unreadable`` if a non-null value fails to parse."""
    parsed = with_columns_no_pushdown(
        lines,
        opening=parse_ledger_amount("vl_saldo_inicial"),
        closing=parse_ledger_amount("vl_saldo_final"),
    )
    parse_failed = "(vl_saldo_inicial IS NOT NULL AND opening IS NULL) OR (vl_saldo_final IS NOT NULL AND closing IS NULL)"
    return with_columns(parsed, unreadable=parse_failed)


def count_lines_by_archive(lines: DataFrame) -> DataFrame:
    """Return each archive name with its parsed period and line count."""
    archives = with_period(aggregate(lines, ["archive_name"], n_lines="count(*)"))
    return archives.selectExpr(
        "archive_name", *PERIOD_COLUMNS, f"{HAS_PERIOD} AS has_period", "n_lines"
    )


def count_key_variants(lines: DataFrame) -> DataFrame:
    """Return each distinct raw entity id with its normalized key and line count."""
    variants = aggregate(lines, ["reg_ans"], n_lines="count(*)")
    return variants.selectExpr(
        "reg_ans", f"{strip_whitespace('reg_ans')} AS registro_ans", "n_lines"
    )


def filter_claims_lines(lines: DataFrame) -> DataFrame:
    """Keep dated lines whose description contains a claims keyword, adding keys, period and closing ``amount``."""
    claims = lines.filter(contains_claims_keyword("descricao"))
    return with_keys(
        with_columns_no_pushdown(
            filter_with_period(claims), amount=parse_ledger_amount("vl_saldo_final")
        )
    )


def drop_empty_amounts(claims: DataFrame) -> DataFrame:
    """Drop null and zero amounts. Negative amounts are reversals and are kept."""
    return claims.filter("amount != 0")


def claims_lines(lines: DataFrame) -> DataFrame:
    """Return the claims lines used in reports, including duplicate lines and parent accounts."""
    return drop_empty_amounts(filter_claims_lines(lines))


def aggregate_claims_by_filing(claims: DataFrame) -> DataFrame:
    """Compute ``amount`` and ``n_lines`` per filing; null keys are grouped as one entity.

    Aggregating before any join avoids skew by reducing even the largest filer to one row per quarter.
    """
    return aggregate(claims, FILING_KEY, n_lines="count(*)", amount=total("amount"))


def aggregate_ledger_claims(lines: DataFrame) -> DataFrame:
    """Compute the result of ``aggregate_claims_by_filing`` directly from ledger lines.

    Lines are pre-aggregated by raw archive name and id, so that each name is parsed once per entity
    and not once per line.
    """
    claims = lines.filter(contains_claims_keyword("descricao"))
    nonzero_claims = drop_empty_amounts(
        with_columns_no_pushdown(claims, amount=parse_ledger_amount("vl_saldo_final"))
    )
    partial_sums = aggregate(
        nonzero_claims,
        ["archive_name", "reg_ans"],
        lines="count(*)",
        money="sum(amount)",
    )
    filings = with_columns(
        filter_with_period(partial_sums), registro_ans=strip_whitespace("reg_ans")
    )
    return aggregate(filings, FILING_KEY, n_lines="sum(lines)", amount=total("money"))


def _find_superseded_versions(lines: DataFrame) -> DataFrame:
    """Return the (raw id, archive name) pairs whose filing has a line that landed later in another archive."""
    versions = aggregate(lines, ["reg_ans", "archive_name"], landed_at="max(landed_at)")
    filings = with_columns(
        filter_with_period(versions), registro_ans=strip_whitespace("reg_ans")
    )
    window_spec = f"PARTITION BY {', '.join(FILING_KEY)} ORDER BY landed_at DESC, archive_name DESC"
    with_latest = with_columns(
        filings, latest=f"first(archive_name) OVER ({window_spec})"
    )
    return with_latest.filter("archive_name != latest").select(
        "reg_ans", "archive_name"
    )


def get_latest_lines(lines: DataFrame) -> DataFrame:
    """Return the dated, keyed lines from each filing's latest archive.

    Few filings are republished, so the lines are anti-joined against the small set of superseded versions.
    """
    keyed_lines = keyed(lines)
    superseded = materialize(_find_superseded_versions(keyed_lines))
    return filter_with_period(
        lookup_join(
            keyed_lines,
            superseded,
            ["reg_ans", "archive_name"],
            "anti",
            salt_from="row_pos",
        )
    )


def deduplicate_balances(latest_lines: DataFrame) -> DataFrame:
    """Deduplicate the output of ``get_latest_lines``, keeping the last line per filing and account."""
    parsed = with_columns(
        latest_lines,
        opening=parse_ledger_amount("vl_saldo_inicial"),
        closing=parse_ledger_amount("vl_saldo_final"),
        is_claims=contains_claims_keyword("descricao"),
    )
    deduplicated = first_per_group(
        parsed,
        [*FILING_KEY, "account"],
        ["landed_at DESC", "member_name DESC", "row_pos DESC"],
    )
    return deduplicated.selectExpr(
        *FILING_KEY,
        "account",
        "archive_name",
        "descricao",
        "opening",
        "closing",
        "is_claims",
    )


def get_current_balances(lines: DataFrame) -> DataFrame:
    """Return the deduplicated account balances from the latest version of each filing."""
    return deduplicate_balances(get_latest_lines(lines))
