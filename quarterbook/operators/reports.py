"""Build the two published reports: claims expenses per entity and quarter, and their summary per name and state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quarterbook.core.frames import aggregate
from quarterbook.core.ordering import top_k_rows, with_global_row_number
from quarterbook.functions.money import total
from quarterbook.operators import ledger, quality, registry

CONSOLIDATED_COLUMNS = (
    "cnpj",
    "razao_social",
    "registro_ans",
    "modalidade",
    "uf",
    "trimestre",
    "ano",
    "valor_despesas",
    *quality.QUALITY_FLAGS,
)
CONSOLIDATED_ORDER = (
    "ano",
    "trimestre",
    "razao_social",
    "cnpj",
    "registro_ans NULLS LAST",
)

SUMMARY_KEY = ("razao_social", "uf")
SUMMARY_ORDER = ("valor_total DESC", "razao_social NULLS LAST", "uf NULLS LAST")
TOP_ENTITIES = 10


def enrich_and_flag_filings(filing_totals: DataFrame, entities: DataFrame) -> DataFrame:
    """Add registry attributes and quality flags to the output of ``ledger.aggregate_claims_by_filing``."""
    return quality.with_quality_flags(
        registry.enrich_aggregates(
            filing_totals.withColumnRenamed("amount", "valor_despesas"), entities
        )
    )


def consolidate(filing_totals: DataFrame, entities: DataFrame) -> DataFrame:
    """Return one validated row per entity and quarter from the output of ``ledger.aggregate_claims_by_filing``.

    An empty registry master indicates a failed download, so the result is empty rather than a report of
    placeholders.
    """
    return (
        enrich_and_flag_filings(filing_totals, entities)
        .filter(entities.exists())
        .selectExpr(*CONSOLIDATED_COLUMNS)
    )


def consolidate_ledger(lines: DataFrame, registry_rows: DataFrame) -> DataFrame:
    """Run ``consolidate`` directly on the extracted ledger lines and the unioned registry files."""
    return consolidate(
        ledger.aggregate_ledger_claims(lines), registry.master(registry_rows)
    )


def summarize(report: DataFrame) -> DataFrame:
    """Compute the total, mean and sample standard deviation of ``valor_despesas`` per name and state.

    Rows with a null name or state are dropped, missing quarters are not zero-filled, and single-row groups
    have a standard deviation of 0.
    """
    return aggregate(
        report.dropna(subset=list(SUMMARY_KEY)),
        SUMMARY_KEY,
        valor_total=total("valor_despesas"),
        media_trimestral="try_divide(double(sum(valor_despesas)), count(valor_despesas))",
        desvio_padrao="coalesce(stddev_samp(valor_despesas), 0)",
    )


def aggregate_summary_totals(
    summary: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the summary's total ``amount`` and row count, overall or per group."""
    return aggregate(summary, group_by, amount=total("valor_total"), n_rows="count(*)")


def build_dashboard(summary: DataFrame, top_n: int = TOP_ENTITIES) -> DataFrame:
    """Union three sections into one table: the grand ``total``, the ``top`` summary rows and totals per ``state``."""
    grand_total = aggregate_summary_totals(summary).selectExpr(
        "'total' AS section", "1 AS pos", "string(NULL) AS label", "*"
    )
    top_entities = top_k_rows(summary, SUMMARY_ORDER, top_n).selectExpr(
        "'top'", "pos", "razao_social", "valor_total", "1L"
    )
    state_totals = with_global_row_number(
        aggregate_summary_totals(summary.filter("uf IS NOT NULL"), ["uf"]),
        ["amount DESC", "uf"],
    )
    return grand_total.union(top_entities).union(
        state_totals.selectExpr("'state'", "int(pos)", "uf", "amount", "n_rows")
    )
