"""Helpers for common DataFrame operations, with columns given as SQL expression strings."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def with_columns(rows: DataFrame, **columns: str) -> DataFrame:
    """Add or replace columns."""
    return rows.withColumns({name: expr(sql) for name, sql in columns.items()})


def aggregate(rows: DataFrame, by: Sequence[str], **aggregations: str) -> DataFrame:
    """Aggregate to one row per group, or to a single row if ``by`` is empty."""
    return rows.groupBy(*by).agg(
        *(expr(f"{sql} AS {name}") for name, sql in aggregations.items())
    )


def with_columns_no_pushdown(rows: DataFrame, **columns: str) -> DataFrame:
    """Add expensive columns so that a downstream filter does not re-evaluate them.

    Catalyst inlines a projected expression into every predicate it pushes down, so a value can be
    parsed up to three times. The output of a single-row generator is not inlined.
    """
    fields = ", ".join(f"{sql} AS {name}" for name, sql in columns.items())
    return rows.selectExpr("*", f"inline(array(struct({fields})))")


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Python worker and has a known size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate.

    It ignores filters and grouping, so it tends to overestimate unless rows are exploded.
    """
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_num_partitions(rows: DataFrame) -> int:
    """Estimate a partition count: one per full split of the plan's largest source, and at least one per core."""
    spark = rows.sparkSession
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    max_source_bytes = max(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )
    num_splits = (
        max_source_bytes
        // spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return max(num_splits, spark.sparkContext.defaultParallelism)


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive per-row work, unless the source has more splits than cores."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores)
        if estimate_num_partitions(rows) == num_cores
        else rows
    )
