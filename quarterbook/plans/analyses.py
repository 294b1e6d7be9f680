"""Analytics jobs on the warehouse fact and dimension tables."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import benchmarks, market, trends, warehouse
from quarterbook.sources.tables import read_table, read_tables


def _read_facts(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "expense_facts")


def _read_star_schema(spark: SparkSession, input_dir: str) -> list[DataFrame]:
    return read_tables(spark, input_dir, "expense_facts", "entity_dim")


def top_growth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the five largest percentage increases in expenses between the warehouse's first and last quarters."""
    return market.top_growth(*_read_star_schema(spark, input_dir))


def state_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top five states by total expenses, with the mean per entity for each."""
    return market.state_distribution(*_read_star_schema(spark, input_dir))


def above_mean_quarters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the company names whose expenses exceeded the quarterly market mean at least twice."""
    return market.above_mean_names(*_read_star_schema(spark, input_dir))


def period_mean(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each quarter's total, mean and number of facts above the mean."""
    return market.compute_period_benchmarks(_read_facts(spark, input_dir))


def fact_dim_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Denormalize the star schema by joining each fact to its entity's attributes."""
    return warehouse.join_dimension(*_read_star_schema(spark, input_dir))


def period_bounds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the first and last quarters in the warehouse."""
    return market.get_period_bounds(_read_facts(spark, input_dir))


def boundary_period_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the facts for the first and last quarters, which are used to measure growth."""
    return market.get_boundary_facts(_read_facts(spark, input_dir))


def endpoint_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the expenses and growth of every entity that filed in both the first and last quarters."""
    return market.compute_entity_growth(_read_facts(spark, input_dir))


def above_period_mean(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the facts whose amount exceeds their quarter's mean."""
    return market.filter_above_period_mean(_read_facts(spark, input_dir))


def abc_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank entities by total expenses and classify them by cumulative share: A up to 80%, B up to 95%, otherwise C."""
    return market.assign_abc_classes(*_read_star_schema(spark, input_dir))


def expense_cube(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a cube of dashboard totals by quarter, state and business type."""
    return market.expense_cube(*_read_star_schema(spark, input_dir))


def market_concentration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute market concentration (HHI and top-four share) by state and quarter."""
    return market.compute_market_concentration(*_read_star_schema(spark, input_dir))


def top_entities_per_state(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top ten entities by expenses per state and quarter, with their rank in the previous quarter."""
    return market.get_top_entities_by_state(*_read_star_schema(spark, input_dir))


def audit_sample(spark: SparkSession, input_dir: str) -> DataFrame:
    """Draw a deterministic monetary unit sample of 100 points per quarter, weighted towards larger amounts."""
    return market.sample_monetary_units(_read_facts(spark, input_dir))


def quarter_own_expenses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert year-to-date expenses to quarterly amounts, with trailing four-quarter totals and year-over-year growth."""
    return trends.deaccumulate_ytd_expenses(_read_facts(spark, input_dir))


def filing_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the ranges of consecutive quarters that each entity missed after its first filing."""
    return trends.filing_gaps(_read_facts(spark, input_dir))


def peer_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find year-over-year changes that are outliers for their business type, e.g. due to a missing decimal separator."""
    return trends.peer_outliers(*_read_star_schema(spark, input_dir))


def trimmed_period_mean(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each quarter's mean after iteratively removing outliers (sigma clipping)."""
    return benchmarks.compute_trimmed_means(_read_facts(spark, input_dir))


def market_expense_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a like-for-like quarterly expense index based on within-entity changes."""
    return benchmarks.expense_index(_read_facts(spark, input_dir))
