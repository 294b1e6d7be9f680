"""Jobs that reload published reports. Their input directory is the output directory of a report job."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarterbook.core.folders import HadoopDirectory
from quarterbook.core.frames import create_local_df
from quarterbook.core.ordering import with_global_row_number
from quarterbook.functions.money import TOTAL_TYPE, total
from quarterbook.operators import reports, serving
from quarterbook.sources.report_files import (
    CONSOLIDATED_FORM,
    SUMMARY_FORM,
    read_consolidated,
    read_summary,
)
from quarterbook.sources.store import OutputStore, add_batch_column
from quarterbook.sources.zipped_csv import DamagedReport, find_archives

log = logging.getLogger(__name__)

DELIVERIES_FOLDER = "deliveries"
_REFRESH_LOG = (
    f"status string, n_rows bigint, total {TOTAL_TYPE}, n_entities bigint, error string"
)


def consolidated_reload(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the zipped consolidated report into the ``report_rows`` table and return it with parsed amounts.

    A corrupt report raises an error and leaves the existing table unchanged.
    """
    report_rows = read_consolidated(spark, f"{input_dir}/{CONSOLIDATED_FORM.name}")
    return serving.parse_expenses(
        OutputStore(spark, output_dir).table("report_rows").replace(report_rows)
    )


def summary_reload(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read names, states and totals from the zipped summary, returning no rows if it is missing or incomplete."""
    return read_summary(spark, f"{input_dir}/{SUMMARY_FORM.name}").select(
        *reports.SUMMARY_KEY, "valor_total"
    )


def summary_reload_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the grand total, top ten entities and totals per state from the zipped summary."""
    return reports.build_dashboard(summary_reload(spark, input_dir))


def refresh_serving_tables(path: str, store: OutputStore) -> str:
    """Replace the expense and entity serving tables together; a corrupt report raises before either changes."""
    expenses = serving.parse_expenses(read_consolidated(store.spark, path))
    entities = with_global_row_number(
        serving.build_entity_list(expenses), serving.LIST_ORDER
    )
    store.table_set("served").replace(expenses=expenses, entities=entities)
    return "loaded" if find_archives(store.spark, path)[1] else "missing"


def process_new_deliveries(
    delivery_paths: Mapping[int, str], store: OutputStore
) -> DataFrame:
    """Process deliveries newer than the last logged one in order, logging serving table metrics after each."""
    serving_tables = store.table_set("served")
    refresh_log = store.table("refresh_log").ensure(
        add_batch_column(StructType.fromDDL(_REFRESH_LOG))
    )
    last_batch_id = refresh_log.last_batch()
    for batch_id in sorted(
        batch_id
        for batch_id in delivery_paths
        if last_batch_id is None or batch_id > last_batch_id
    ):
        try:
            status, error = (
                refresh_serving_tables(delivery_paths[batch_id], store),
                None,
            )
        except DamagedReport as exc:
            status, error = "failed", str(exc)
            log.error("Delivery %d is not served: %s", batch_id, error)
        metrics = (0, 0, 0)
        if serving_tables.exists():
            expense_stats = serving_tables.read("expenses").selectExpr(
                "count(*)", total("valor_despesas")
            )
            metrics = (*expense_stats.first(), serving_tables.read("entities").count())
        refresh_log.put_batch(
            create_local_df(store.spark, [(status, *metrics, error)], _REFRESH_LOG),
            batch_id,
        )
    return refresh_log.read().selectExpr(
        "int(batch) AS delivery", "status", "n_rows", "total", "n_entities"
    )


def serving_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the serving tables from ``deliveries/1``, ``deliveries/2``, etc. in order, skipping corrupt reports."""
    deliveries_dir = HadoopDirectory(spark, f"{input_dir}/{DELIVERIES_FOLDER}")
    delivery_paths = {
        int(name): f"{deliveries_dir.path}/{name}"
        for name in deliveries_dir.names()
        if name.isdecimal()
    }
    return process_new_deliveries(delivery_paths, OutputStore(spark, output_dir))
