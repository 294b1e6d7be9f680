"""Serving-layer jobs that read the raw report rows and the requests table."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.core.ordering import with_global_row_number
from quarterbook.functions.money import format_currency
from quarterbook.operators import serving
from quarterbook.session import run_concurrently
from quarterbook.sources.store import VersionedOutput, OutputStore
from quarterbook.sources.tables import read_table


def _read_expenses(spark: SparkSession, input_dir: str) -> DataFrame:
    return serving.parse_expenses(read_table(spark, input_dir, "report_rows"))


def _read_entities(spark: SparkSession, input_dir: str) -> DataFrame:
    return serving.build_entity_list(_read_expenses(spark, input_dir))


def _read_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "read_requests")


def _publish_json(documents: DataFrame, output: VersionedOutput) -> DataFrame:
    version = output.next_version()
    documents.write.json(f"{output.path}/{version}", ignoreNullFields=False)
    output.publish(version)
    return output.spark.read.json(
        output.current_folders(), schema=documents.schema, mode="FAILFAST"
    )


def serving_tables_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the typed expense table and the entity list, and return the list ordered by name."""
    store = OutputStore(spark, output_dir)
    expenses = store.table("served_expenses").replace(_read_expenses(spark, input_dir))
    return store.table("served_entities").replace(
        with_global_row_number(serving.build_entity_list(expenses), serving.LIST_ORDER)
    )


def entity_page(spark: SparkSession, input_dir: str) -> DataFrame:
    """Paginate the unfiltered entity list into precomputed pages of ten profiles, with counts."""
    return serving.list_documents(_read_entities(spark, input_dir))


def entity_search(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all entities matching each distinct, valid search term in the requests."""
    return serving.search(
        _read_entities(spark, input_dir),
        serving.search_patterns(_read_requests(spark, input_dir)),
    )


def entity_search_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each list request, return the requested page of entities matching by name or tax ID."""
    return serving.build_search_responses(
        _read_requests(spark, input_dir), _read_entities(spark, input_dir)
    )


def entity_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each detail request, look up the entity profile by tax ID."""
    return serving.build_lookup_responses(
        _read_requests(spark, input_dir), _read_entities(spark, input_dir)
    )


def entity_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each history request, return the requested page of quarterly expenses for its tax ID."""
    return serving.build_history_responses(
        _read_requests(spark, input_dir), _read_expenses(spark, input_dir)
    )


def market_statistics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row with total and mean expenses, the entity count and the top five states."""
    return serving.market_statistics(_read_expenses(spark, input_dir))


def nested_json_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the statistics and all history pages as JSON Lines, and return the pages read back from the output."""
    store = OutputStore(spark, output_dir)
    expenses = _read_expenses(spark, input_dir)
    _, history_pages = run_concurrently(
        spark,
        lambda: _publish_json(
            serving.market_statistics(expenses), store.output("statistics_document")
        ),
        lambda: _publish_json(
            serving.history_documents(expenses), store.output("history_documents")
        ),
    )
    return history_pages


def currency_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each report amount alongside its formatted local currency string."""
    currency_expr = format_currency("valor_despesas")
    return _read_expenses(spark, input_dir).selectExpr(
        "row_id", "valor_despesas AS amount", f"{currency_expr} AS amount_text"
    )
