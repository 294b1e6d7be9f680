"""Cleaning, audit and approximate aggregation jobs for the extracted ledger lines."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import audits, histories, ledger, registry, sketches
from quarterbook.operators.ledger import FILING_KEY
from quarterbook.plans.findings import quarantine_rows
from quarterbook.sources.store import OutputStore
from quarterbook.sources.tables import read_table, read_tables

LINE = ("archive_name", "member_name", "row_pos")


def _read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "ledger_lines")


def _read_master(spark: SparkSession, input_dir: str) -> DataFrame:
    return registry.master(read_table(spark, input_dir, "registry_rows"))


def period_tagging(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each archive's line count and the year and quarter parsed from its name."""
    return ledger.count_lines_by_archive(_read_lines(spark, input_dir))


def key_normalise(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each raw entity ID in the ledger to its normalized join key."""
    return ledger.count_key_variants(_read_lines(spark, input_dir))


def claims_filter(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return lines on claims accounts that have a reporting period, including null and zero amounts."""
    return ledger.filter_claims_lines(_read_lines(spark, input_dir)).selectExpr(
        *LINE, *FILING_KEY, "amount"
    )


def amount_normalise(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each line's balances as decimals. Unparseable lines are also quarantined with their raw values."""
    parsed = ledger.with_balances(_read_lines(spark, input_dir))
    quarantine_table = OutputStore(spark, output_dir).table("unreadable_lines")
    quarantine_rows(
        parsed.filter("unreadable"), quarantine_table, "lines have an unreadable amount"
    )
    return parsed.selectExpr(*LINE, "opening", "closing", "unreadable")


def enriched_claims_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the report's audit trail: each included claims line, enriched with its entity's attributes."""
    claims = ledger.claims_lines(_read_lines(spark, input_dir)).selectExpr(
        *LINE, *FILING_KEY, "amount"
    )
    enriched = registry.enrich_lines(claims, _read_master(spark, input_dir))
    return enriched.selectExpr(*claims.columns, "matched", *registry.ATTRIBUTES)


def money_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile the ledger to the report with line counts and amounts per archive and processing outcome."""
    return audits.summarize_line_outcomes(
        *read_tables(spark, input_dir, "ledger_lines", "registry_rows")
    )


def duplicate_lines_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate accounts per entity and archive, classified as redelivered, retyped or conflicting."""
    return audits.find_duplicate_accounts(_read_lines(spark, input_dir))


def restatement_diff(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the change in each restated filing's claims and the amount that the standard report double-counts."""
    return audits.find_restatements(ledger.claims_lines(_read_lines(spark, input_dir)))


def claims_development(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each quarter's claims total as of every month end, reflecting late and restated filings."""
    return histories.claims_development(
        ledger.claims_lines(_read_lines(spark, input_dir))
    )


def reference_date_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag archives whose name has no quarter or does not match the reference dates of their lines."""
    return audits.check_archive_dates(_read_lines(spark, input_dir))


def orphan_key_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize claims for IDs missing from the registry and suggest matches that ignore leading zeros."""
    return audits.match_orphan_keys(
        ledger.aggregate_ledger_claims(_read_lines(spark, input_dir)),
        _read_master(spark, input_dir),
    )


def filings_outside_registration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find claims filed for quarters before an entity's registration or after its cancellation."""
    return audits.find_filings_outside_registration(
        ledger.aggregate_ledger_claims(_read_lines(spark, input_dir)),
        _read_master(spark, input_dir),
    )


def sales_region_expenses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate claims by quarter and the entity's sales region type."""
    return audits.aggregate_claims_by_sales_region(
        ledger.aggregate_ledger_claims(_read_lines(spark, input_dir)),
        _read_master(spark, input_dir),
    )


def approx_distinct_filers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write quarterly sketches and estimate distinct entities and accounts per quarter, per year and overall."""
    quarterly_sketches = (
        OutputStore(spark, output_dir)
        .table("filer_sketches")
        .replace(sketches.filer_sketches(_read_lines(spark, input_dir)))
    )
    return sketches.estimate_distinct_filers(quarterly_sketches)


def approx_expense_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate percentiles of claims line amounts per quarter, for use as review thresholds."""
    return sketches.estimate_amount_quantiles(
        ledger.claims_lines(_read_lines(spark, input_dir))
    )


def approx_heavy_hitters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find entities and account codes that each appear in roughly 1% of lines or more."""
    return sketches.find_heavy_hitters(
        _read_lines(spark, input_dir), ["reg_ans", "cd_conta_contabil"]
    )
