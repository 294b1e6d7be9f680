"""Shared scratch storage for checkpoints and intermediate tables that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from quarterbook.core.folders import HadoopDirectory

# Small row groups let a file be split across many tasks. Check their size often, since single rows can be large.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 10,
    "parquet.page.size.row.check.max": 100,
}

_scoped_scratch_dirs: ContextVar[list[HadoopDirectory] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session falls back to a temporary one."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarterbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, preserving its partitioning and row order."""
    spark = rows.sparkSession
    checkpoint_dir = HadoopDirectory(spark, get_checkpoint_dir(spark)).path
    if not f"{spark.sparkContext.getCheckpointDir()}/".startswith(f"{checkpoint_dir}/"):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch Parquet table and read it back.

    Unlike a checkpoint, the table is compressed, supports column pruning and gives Spark accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(path)
    if (scratch_dirs := _scoped_scratch_dirs.get()) is not None:
        scratch_dirs.append(HadoopDirectory(spark, path))
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the tables that ``materialize`` wrote within this scope.

    DataFrames are lazy and may still depend on those tables, so collect or write results before the scope exits.
    """
    scratch_dirs = []
    token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.file_system.delete(scratch_dir.location(), True)


def materialize_step(step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize a step's result and delete its intermediate scratch tables."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(materialize, step())
