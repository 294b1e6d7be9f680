"""Distributed file listing and reading on executors.

Spark's file sources skip empty files and names starting with ``_`` or ``.``, list all files in a single process,
and cannot read only the paths held in a column. Reading a landing zone requires avoiding all three limitations.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from quarterbook.core.frames import create_local_df
from quarterbook.core.workspace import materialize

_PATHS_PER_TASK = 128
_BATCH_BYTES = 16 << 20
_BATCH_ENTRIES = 10_000


def resolve_arrow_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow filesystem and path, since Python workers cannot use Hadoop's API."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@=')}"
    )


def repartition_paths(paths_df: DataFrame, num_paths: int) -> DataFrame:
    """Repartition file or folder paths by count, since the rows are too small for size-based partitioning."""
    parallelism = paths_df.sparkSession.sparkContext.defaultParallelism
    return paths_df.repartition(
        max(num_paths // _PATHS_PER_TASK, min(num_paths, parallelism), 1), "stored_as"
    )


def _list_folders(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = resolve_arrow_filesystem(root)
    entries = (
        {
            "stored_as": folder
            + entry.base_name
            + ("/" if entry.type == fs.FileType.Directory else ""),
            "size_bytes": entry.size or 0,
            "modified_us": (entry.mtime_ns or 0) // 1000,
        }
        for batch in batches
        for folder in batch["stored_as"].to_pylist()
        for entry in filesystem.get_file_info(fs.FileSelector(f"{base_path}/{folder}"))
    )
    return (
        pa.RecordBatch.from_pylist(list(entry_batch))
        for entry_batch in batched(entries, _BATCH_ENTRIES)
    )


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the files under ``root`` with their relative path (``stored_as``), size and modification time.

    Runs one Spark job per directory level.
    """
    folders_df = create_local_df(spark, [("",)], "stored_as string")
    num_folders = 1
    level_dfs = []
    while num_folders:
        schema = "stored_as string, size_bytes bigint, modified_us bigint"
        level_dfs.append(
            materialize(
                repartition_paths(folders_df, num_folders).mapInArrow(
                    partial(_list_folders, root), schema
                )
            )
        )
        folders_df = level_dfs[-1].filter("endswith(stored_as, '/')")
        num_folders = folders_df.count()
    files_df = reduce(DataFrame.union, level_dfs).filter("NOT endswith(stored_as, '/')")
    return files_df.selectExpr(
        "stored_as",
        "size_bytes",
        "to_timestamp_ntz(timestamp_micros(modified_us)) AS modified_at",
    )


def add_file_content(paths_df: DataFrame, root: str, num_paths: int) -> DataFrame:
    """Add a ``file_bytes`` column with the content of each ``stored_as`` path under ``root``, empty for missing files.

    Only the paths are shuffled. Downstream filters on other columns are pushed down, so excluded files are never opened.
    """

    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filesystem, base_path = resolve_arrow_filesystem(root)
        for paths in batches:
            contents, buffered_bytes = [], 0
            for position, path in enumerate(paths.to_pylist(), 1):
                try:
                    with filesystem.open_input_file(f"{base_path}/{path}") as stream:
                        contents.append(stream.read())
                except FileNotFoundError:
                    contents.append(b"")
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BATCH_BYTES or position == len(paths):
                    yield pa.array(contents, pa.binary())
                    contents, buffered_bytes = [], 0

    return repartition_paths(paths_df, num_paths).withColumn(
        "file_bytes", arrow_udf(read_files, "binary")("stored_as")
    )
