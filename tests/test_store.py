from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from quarterbook.core.folders import HadoopDirectory
from quarterbook.core.workspace import (
    checkpoint,
    materialize,
    materialize_step,
    scratch_scope,
    get_checkpoint_dir,
)
from quarterbook.session import run_concurrently
from quarterbook.sources.store import MILESTONE_VERSIONS, OutputStore
from tests.compare import assert_rows_equal


def test_failed_write_preserves_current_version(spark, store):
    table = store.table("numbers")
    with pytest.raises(FileNotFoundError):
        table.read()
    first_version_df = table.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(100).selectExpr("IF(id = 99, raise_error('stopped'), id) AS id")
        )
    assert_rows_equal(table.read(), [(0,), (1,), (2,)])
    assert_rows_equal(table.replace(table.read().filter("id > 1")), [(2,)])
    assert first_version_df.count() == 3


def test_replace_partitions_does_not_rewrite_other_partitions(spark, store):
    table = store.table("parts")
    df = spark.range(4).selectExpr("smallint(id % 2) AS part", "id")
    unchanged_files = {
        path for path in table.replace(df, ["part"]).inputFiles() if "part=0" in path
    }
    merged_df = table.replace_partitions(
        spark.range(1, 3).selectExpr("smallint(id) AS part", "id * 10 AS id"), ["part"]
    )
    assert_rows_equal(merged_df, [(0, 0), (0, 2), (1, 10), (2, 20)])
    assert merged_df.dtypes == df.dtypes and unchanged_files < set(
        table.read().inputFiles()
    )


def test_empty_partitioned_table_preserves_schema(spark, store):
    empty_df = spark.range(0).selectExpr("id", "array('a') AS words", "1 AS part")
    store.table("nothing").replace(empty_df, ["part"])
    assert store.table("nothing").read().dtypes == empty_df.dtypes


def test_put_batch_overwrites_existing_batch(spark, store):
    table = store.table("batches")
    for batch_id, row_count in [(1, 1), (10, 3), (10, 2)]:
        table.put_batch(spark.range(row_count), batch_id)
    assert_rows_equal(table.read(), [(0, 1), (0, 10), (1, 10)])
    assert table.last_batch() == 10


def test_finds_latest_version_without_directory_listing(store, monkeypatch):
    output = store.output("long lived")
    for version_number in range(1, 5 * MILESTONE_VERSIONS):
        assert (version := output.next_version()) == f"version={version_number}"
        output.publish(version, number=version_number)
    monkeypatch.delattr(HadoopDirectory, "names")
    # Simulate one run failing after allocating a milestone version, and another after starting to write to it.
    assert (
        output.next_version()
        == output.next_version()
        == f"version={version_number + 1}"
    )
    Path(store.path, "long lived", f"version={version_number + 1}").mkdir()
    assert (
        output.manifest()["number"] == version_number
        and output.next_version() == f"version={version_number + 2}"
    )


def test_scratch_data_is_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        str(checkpoint_dir) in path for path in materialize(spark.range(3)).inputFiles()
    )
    checkpointed_df = checkpoint(spark.range(3))
    assert list(checkpoint_dir.glob("*/rdd-*")) and checkpointed_df.count() == 3


def test_scratch_scope_deletes_only_its_own_scratch_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        (scoped_df,) = run_concurrently(spark, lambda: materialize(outer_df))
        output_df = OutputStore(spark).table("kept").replace(scoped_df)
    assert not any(
        Path(urlparse(file).path).exists() for file in scoped_df.inputFiles()
    )
    assert outer_df.count() == output_df.count() == 3


def test_materialize_step_deletes_intermediate_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    tables_before = set(checkpoint_dir.glob("table-*"))
    result_df = materialize_step(lambda: materialize(spark.range(3)).filter("id > 0"))
    assert (
        result_df.count() == 2
        and len(set(checkpoint_dir.glob("table-*")) - tables_before) == 1
    )


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
