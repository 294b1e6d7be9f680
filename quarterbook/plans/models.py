"""Jobs that train models on the filings and persist the results."""

import logging

from pyspark.sql import DataFrame, SparkSession

from quarterbook.core.workspace import materialize
from quarterbook.models import (
    business_types,
    cancellation,
    forecast,
    peer_groups,
    unusual_filings,
)
from quarterbook.operators import accounts, ledger, registry
from quarterbook.sources.store import OutputStore
from quarterbook.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)


def _read_balances_and_master(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    lines, registry_rows = read_tables(
        spark, input_dir, "ledger_lines", "registry_rows"
    )
    return ledger.get_current_balances(lines), registry.master(registry_rows)


def expense_forecast(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast the latest quarter from earlier quarters and log the error alongside a prior-year baseline."""
    store = OutputStore(spark, output_dir)
    facts = read_table(spark, input_dir, "expense_facts")
    forecasts = forecast.forecast_latest_quarter(facts, store.output("forecast_model"))
    stored_forecasts = store.table("forecasts").replace(forecasts)
    error_metrics = (
        store.table("forecast_errors")
        .replace(forecast.forecast_errors(stored_forecasts))
        .first()
    )
    log.info(
        "Median relative error over %d entities: forecast %s, baseline %s",
        *error_metrics
    )
    return stored_forecasts


def modality_imputation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each filer's business type using only its balances."""
    model_output = OutputStore(spark, output_dir).output("business_type_model")
    return business_types.impute_types(
        *_read_balances_and_master(spark, input_dir), model_output
    )


def cancellation_risk(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, year: int = 2024
) -> DataFrame:
    """Predict each entity's risk of cancellation after ``year`` from its balances for that year."""
    model_output = OutputStore(spark, output_dir).output("cancellation_model")
    return cancellation.train_risk_model(
        *_read_balances_and_master(spark, input_dir), year, model_output
    )


def peer_clusters(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster entities into six peer groups by claims expense mix and write each group's size and mean profile."""
    balances = accounts.balances_with_leaves(
        read_table(spark, input_dir, "ledger_lines")
    )
    assignments, clusters = peer_groups.cluster_by_claims_mix(balances)
    OutputStore(spark, output_dir).table("peer_clusters").replace(clusters)
    return assignments


def unusual_filing_scores(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank all filings by descending anomaly score and identify the account to audit first in each."""
    deviations = materialize(
        unusual_filings.compute_balance_deviations(
            *_read_balances_and_master(spark, input_dir)
        )
    )
    baseline = (
        OutputStore(spark, output_dir)
        .table("ordinary_balances")
        .replace(unusual_filings.ordinary_balances(deviations))
    )
    return unusual_filings.rank_filings_by_anomaly(deviations, baseline)
