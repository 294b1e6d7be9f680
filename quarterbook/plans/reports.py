"""Jobs that validate and publish the consolidated report and its summary."""

import logging

from pyspark.sql import DataFrame, SparkSession

from quarterbook.core.ordering import with_global_row_number
from quarterbook.functions.money import report_amount
from quarterbook.functions.periods import PERIOD_COLUMNS
from quarterbook.operators import companies, crawl, ingest, ledger, quality, reports
from quarterbook.plans.crawl import publish_manifest, quarantine_unresolved_directories
from quarterbook.plans.findings import quarantine_skipped_files, quarantine_rows
from quarterbook.session import run_concurrently
from quarterbook.sources.landing import open_landing, read_landed_files
from quarterbook.sources.records import ScanResult
from quarterbook.sources.report_files import (
    COMPANY_FORM,
    CONSOLIDATED_FORM,
    SUMMARY_FORM,
)
from quarterbook.sources.store import OutputStore
from quarterbook.sources.tables import read_table, read_tables
from quarterbook.sources.zipped_csv import CsvForm, write_zipped_csv

log = logging.getLogger(__name__)


def _count_nonconforming(flagged_df: DataFrame) -> tuple[int, int]:
    n_rows, n_invalid = flagged_df.selectExpr(
        "count(*)", "count_if(NOT registro_conforme)"
    ).first()
    level = logging.WARNING if n_invalid else logging.INFO
    log.log(level, "%d of %d rows are flagged as nonconforming", n_invalid, n_rows)
    return n_rows, n_invalid


def _publish_flagged(
    ordered_df: DataFrame, csv_format: CsvForm, store: OutputStore
) -> DataFrame:
    n_rows, n_invalid = _count_nonconforming(ordered_df)
    if n_rows:
        write_zipped_csv(
            ordered_df,
            store.output(csv_format.name),
            csv_format,
            n_rows=n_rows,
            n_nonconforming=n_invalid,
        )
    else:
        log.warning(
            "There are no claims lines or no registry, so %s is not written",
            csv_format.name,
        )
    return ordered_df


def _quarantine_skipped_inputs(
    entities: ScanResult, lines: ScanResult, store: OutputStore
) -> list[DataFrame]:
    return run_concurrently(
        store.spark,
        lambda: quarantine_skipped_files(
            entities, store.table("skipped_registry_files")
        ),
        lambda: quarantine_skipped_files(lines, store.table("skipped_archives")),
    )


def _build_ordered_summary(consolidated: DataFrame) -> DataFrame:
    return with_global_row_number(
        reports.summarize(consolidated), reports.SUMMARY_ORDER
    )


def _publish_ordered_summary(ordered_df: DataFrame, store: OutputStore) -> DataFrame:
    if not ordered_df.isEmpty():
        write_zipped_csv(ordered_df, store.output(SUMMARY_FORM.name), SUMMARY_FORM)
    return ordered_df


def publish_consolidated(consolidated: DataFrame, store: OutputStore) -> DataFrame:
    """Add row numbers and publish the report as zipped CSV. Empty input leaves the previous report unchanged."""
    return _publish_flagged(
        with_global_row_number(consolidated, reports.CONSOLIDATED_ORDER),
        CONSOLIDATED_FORM,
        store,
    )


def publish_summary(consolidated: DataFrame, store: OutputStore) -> DataFrame:
    """Build the summary, ordered by descending total, and publish it as zipped CSV unless it is empty."""
    return _publish_ordered_summary(_build_ordered_summary(consolidated), store)


def publish_from_scans(
    entities: ScanResult, claims: ScanResult, store: OutputStore
) -> tuple[DataFrame, DataFrame]:
    """Build, publish and return both reports from the scanned registry master and claims lines.

    Each output is written while the next is computed. Outputs are still committed in order: the skipped-file tables,
    the consolidated report, then the summary.
    """
    filing_totals = ledger.aggregate_claims_by_filing(
        ledger.drop_empty_amounts(claims.rows)
    )
    _, consolidated = run_concurrently(
        store.spark,
        lambda: _quarantine_skipped_inputs(entities, claims, store),
        lambda: with_global_row_number(
            reports.consolidate(filing_totals, entities.rows),
            reports.CONSOLIDATED_ORDER,
        ),
    )
    _, summary = run_concurrently(
        store.spark,
        lambda: _publish_flagged(consolidated, CONSOLIDATED_FORM, store),
        lambda: _build_ordered_summary(consolidated),
    )
    return consolidated, _publish_ordered_summary(summary, store)


def crawl_to_reports(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select files from each portal's listing pages, publish both reports from them and return the summary.

    A link with no landed file is treated as a failed download, and selection falls back to the next candidate.
    """
    store = OutputStore(spark, output_dir)
    pages = read_table(spark, input_dir, "listing_pages")
    landing = open_landing(spark, input_dir)
    landed_candidates = crawl.with_landed_file_id(
        crawl.list_candidate_files(pages), landing.catalog
    ).filter("file_id IS NOT NULL")
    manifest = publish_manifest(crawl.build_manifest(landed_candidates), store)
    _, scans = run_concurrently(
        spark,
        lambda: quarantine_unresolved_directories(manifest, pages, store),
        lambda: ingest.extract_master_and_claims(landing.fetch(manifest)),
    )
    _, summary = publish_from_scans(*scans, store)
    return summary


def landed_files_to_reports(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish both reports from all landed files and return the consolidated report."""
    scans = ingest.extract_master_and_claims(read_landed_files(spark, input_dir))
    consolidated, _ = publish_from_scans(*scans, OutputStore(spark, output_dir))
    return consolidated


def company_expense_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish claims expenses per company and quarter, using only the latest versions and leaf accounts."""
    store = OutputStore(spark, output_dir)
    scans = ingest.read_registry_and_ledger_records(
        read_landed_files(spark, input_dir), ["file_id", "modified_at"]
    )
    entities, lines = _quarantine_skipped_inputs(*scans, store)
    null_key_lines = lines.filter("reg_ans IS NULL OR cd_conta_contabil IS NULL")
    ordered_df, _ = run_concurrently(
        spark,
        lambda: with_global_row_number(
            companies.company_expenses(lines, entities), [*PERIOD_COLUMNS, "cnpj"]
        ).drop("pos"),
        lambda: quarantine_rows(
            null_key_lines,
            store.table("keyless_records"),
            "ledger records lack an entity or an account",
        ),
    )
    return _publish_flagged(ordered_df, COMPANY_FORM, store)


def consolidate_quarterly(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute validated claims expenses per entity and quarter from the ledger table, without sorting or publishing."""
    return reports.consolidate_ledger(
        *read_tables(spark, input_dir, "ledger_lines", "registry_rows")
    )


def entity_state_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute total, mean and standard deviation of claims per name and state, without sorting or publishing."""
    return reports.summarize(consolidate_quarterly(spark, input_dir))


def consolidated_report_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish validated claims expenses per entity and quarter from the ledger table."""
    return publish_consolidated(
        consolidate_quarterly(spark, input_dir), OutputStore(spark, output_dir)
    )


def summary_report_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish total, mean and standard deviation of claims expenses per name and state from the ledger table."""
    return publish_summary(
        consolidate_quarterly(spark, input_dir), OutputStore(spark, output_dir)
    )


def nonconforming_count(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per quarter, count the consolidated rows that fail each quality rule and sum the nonconforming amounts."""
    return quality.build_quality_scorecard(
        consolidate_quarterly(spark, input_dir), PERIOD_COLUMNS
    )


def conformity_flags(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each raw report row with its four data quality flags and return the flags."""
    flagged_df = quality.with_quality_flags(
        read_table(spark, input_dir, "report_rows"), report_amount("valor_despesas")
    )
    stored_df = (
        OutputStore(spark, output_dir).table("flagged_report").replace(flagged_df)
    )
    _count_nonconforming(stored_df)
    return stored_df.selectExpr("row_id", *quality.QUALITY_FLAGS)
