"""Jobs for the combined registry of active and cancelled entities."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import quality, registry
from quarterbook.sources.tables import read_table


def _read_registry_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "registry_rows")


def registry_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate the registry to each entity's first row, preferring active over cancelled, and add its row count."""
    return registry.build_master_with_counts(_read_registry_rows(spark, input_dir))


def registry_newest_master(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate the registry by latest registration date, flagging rows that differ from the default master."""
    return registry.build_latest_master(_read_registry_rows(spark, input_dir))


def tax_id_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate each registry tax ID, returning the failure reason or, if valid, the number of entities sharing it."""
    return quality.validate_tax_ids(_read_registry_rows(spark, input_dir))


def registry_churn(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count registrations, cancellations and active entities per business type and year."""
    return registry.compute_churn(
        registry.master(_read_registry_rows(spark, input_dir))
    )


def entity_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group entities into companies linked by a shared tax ID root or name."""
    return registry.build_company_groups(
        registry.master(_read_registry_rows(spark, input_dir))
    )


def similar_entity_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find entity pairs with identical or similar names, which reports grouped by name could merge or split."""
    return registry.find_similar_names(
        registry.master(_read_registry_rows(spark, input_dir))
    )
