"""Dashboard metrics computed directly from the extracted ledger, as a preview before any report is published."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.core.ordering import first_per_group, top_k_rows
from quarterbook.operators import reports, serving
from quarterbook.plans.reports import consolidate_quarterly, entity_state_stats


def global_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute total claims expenses, the mean per entity and quarter, and the number of distinct tax IDs."""
    return serving.compute_global_kpis(consolidate_quarterly(spark, input_dir))


def top_states(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top five states by claims expenses."""
    return serving.get_top_states(consolidate_quarterly(spark, input_dir))


def entity_dimension(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one profile per tax ID with expenses, taken from its first row in report order."""
    first_rows = first_per_group(
        consolidate_quarterly(spark, input_dir), ["cnpj"], reports.CONSOLIDATED_ORDER
    )
    return first_rows.select("cnpj", *serving.PROFILE)


def summary_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the summary report's grand total and row count."""
    return reports.aggregate_summary_totals(entity_state_stats(spark, input_dir))


def state_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the summary report's total and row count by state."""
    return reports.aggregate_summary_totals(
        entity_state_stats(spark, input_dir), ["uf"]
    )


def top_entities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top ten (company name, state) pairs by claims expenses."""
    top_rows = top_k_rows(
        entity_state_stats(spark, input_dir),
        reports.SUMMARY_ORDER,
        reports.TOP_ENTITIES,
    )
    return top_rows.select("pos", *reports.SUMMARY_KEY, "valor_total")
