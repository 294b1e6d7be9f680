"""Jobs on the deduplicated ledger, which has one balance per entity, quarter and account."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.functions.periods import PERIOD_COLUMNS
from quarterbook.operators import accounts, ledger, registry
from quarterbook.sources.store import OutputStore
from quarterbook.sources.tables import read_table


def _read_balances(spark: SparkSession, input_dir: str) -> DataFrame:
    return ledger.get_current_balances(read_table(spark, input_dir, "ledger_lines"))


def current_balances(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated balances from the latest version of each filing, partitioned by year and quarter."""
    return (
        OutputStore(spark, output_dir)
        .table("balances")
        .replace(_read_balances(spark, input_dir).drop("is_claims"), PERIOD_COLUMNS)
    )


def leaf_account_expenses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each filing's claims total over leaf accounts, and the amount double-counted by including parent accounts."""
    return accounts.leaf_claims(
        accounts.balances_with_leaves(read_table(spark, input_dir, "ledger_lines"))
    )


def sector_trial_balance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a sector-wide trial balance for each quarter by rolling up the leaf accounts."""
    return accounts.trial_balance(
        accounts.balances_with_leaves(read_table(spark, input_dir, "ledger_lines"))
    )


def account_hierarchy_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find parent accounts whose balance differs from the sum of their children."""
    return accounts.unbalanced_parents(_read_balances(spark, input_dir))


def balance_continuity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find accounts whose opening balance differs from the previous quarter's closing balance."""
    return accounts.continuity_breaks(_read_balances(spark, input_dir))


def loss_ratio(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the loss ratio (claims over premiums) for each filing and for its business type."""
    entities = registry.master(read_table(spark, input_dir, "registry_rows"))
    return accounts.loss_ratios(_read_balances(spark, input_dir), entities)


def account_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive a chart of accounts from the filings, repairing mojibake in the descriptions."""
    return accounts.catalog(read_table(spark, input_dir, "ledger_lines"))
