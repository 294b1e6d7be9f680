"""Versioned job outputs that are replaced atomically, without deleting any files.

Each write goes to a new ``version=N`` folder and is committed by adding a manifest to it. Readers use the
highest version that has a manifest. If a job fails partway, the previous version remains current and the
uncommitted files are never read. Each output supports only one writer at a time.

A stream adds a version per micro-batch, so an empty marker file is written under ``_milestones`` every
``MILESTONE_VERSIONS`` versions. The latest version can then be found with a few existence checks, regardless of
how many versions there are or which old ones have been deleted.
"""

import json
from bisect import bisect_left
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from quarterbook.core.folders import HadoopDirectory
from quarterbook.core.workspace import new_scratch_path

MANIFEST = "_manifest.json"
MILESTONE_VERSIONS = 32


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as empty."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def add_batch_column(schema: StructType) -> StructType:
    """Return a copy of ``schema`` with the ``batch`` column that ``Table.put_batch`` adds."""
    return StructType(list(schema)).add("batch", "long")


def _get_partition_path(folder: str) -> str:
    return folder.partition("/")[2]


class VersionedOutput:
    """A versioned folder of files in any format."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = HadoopDirectory(spark, path)
        self.path = self._folder.path

    def _last_milestone(self) -> int:
        def is_missing(milestone: int) -> bool:
            return not self._folder.exists(f"_milestones/{milestone}")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _newest_version(self) -> int:
        """Return the highest version number in use, whether or not it was published."""
        if not (milestone := self._last_milestone()):
            version_names = (
                name for name in self._folder.names() if name.startswith("version=")
            )
            return max(
                (int(name.removeprefix("version=")) for name in version_names),
                default=0,
            )
        candidates = range((milestone + 1) * MILESTONE_VERSIONS - 1, 0, -1)
        return next(
            (
                number
                for number in candidates
                if self._folder.exists(f"version={number}")
            ),
            0,
        )

    def manifest(self) -> dict | None:
        """Return the manifest of the current version, or ``None`` if nothing has been published."""
        for number in range(self._newest_version(), 0, -1):
            if self._folder.exists(f"version={number}/{MANIFEST}"):
                return json.loads(
                    self._folder.read_text(f"version={number}/{MANIFEST}")
                )
        return None

    def exists(self) -> bool:
        return self.manifest() is not None

    def current_folders(self) -> list[str]:
        """Return the folders that contain the published files."""
        manifest = self.manifest()
        return (
            [f"{self.path}/{folder}" for folder in manifest["folders"]]
            if manifest
            else []
        )

    def next_version(self) -> str:
        """Return the name of the next unused version folder, writing a milestone marker if one is due."""
        number = self._newest_version() + 1
        if number % MILESTONE_VERSIONS == 0:
            self._folder.touch(f"_milestones/{number // MILESTONE_VERSIONS}")
        return f"version={number}"

    def publish(self, version: str, **metadata) -> None:
        """Commit a fully written version, recording ``metadata`` in its manifest."""
        self._folder.create_text(
            f"{version}/{MANIFEST}", json.dumps({"folders": [version]} | metadata)
        )


class Table(VersionedOutput):
    """A versioned Parquet table."""

    def ensure(self, schema: StructType) -> "Table":
        """Publish an empty table if none exists, so that it can be read before its first rows arrive."""
        if not self.exists():
            self.publish(self.next_version(), folders=[], schema=schema.jsonValue())
        return self

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the current version. Later writes do not affect the returned DataFrame.

        If ``partitions`` such as ``bucket=3`` are given, all other partitions are pruned before files are listed.
        """
        manifest = self.manifest()
        if manifest is None:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        folders = [
            folder
            for folder in manifest["folders"]
            if partitions is None or _get_partition_path(folder) in partitions
        ]
        return self._scan(folders, StructType.fromJson(manifest["schema"]))

    def partitions(self) -> list[str]:
        """Return the partition of each stored folder. Partitions that were appended to appear more than once."""
        return [_get_partition_path(folder) for folder in self._stored_folders()]

    def replace(
        self, df: DataFrame, partition_by: Sequence[str] = (), **metadata
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return a DataFrame over the written data."""
        version, new_folders = self._write(df, partition_by)
        self.publish(
            version, folders=new_folders, schema=df.schema.jsonValue(), **metadata
        )
        return self._scan(new_folders, df.schema)

    def replace_partitions(
        self, df: DataFrame, partition_by: Sequence[str]
    ) -> DataFrame:
        """Overwrite the partitions present in ``df``. Other partitions are neither read nor rewritten."""
        existing_folders = self._stored_folders()
        version, new_folders = self._write(df, partition_by)
        folders = list(
            {
                _get_partition_path(folder): folder
                for folder in existing_folders + new_folders
            }.values()
        )
        self.publish(version, folders=folders, schema=df.schema.jsonValue())
        return self._scan(folders, df.schema)

    def add(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        retire: Collection[str] = (),
        **metadata,
    ) -> None:
        """Drop the partitions listed in ``retire`` and append ``df`` in a single atomic commit."""
        retained_folders = [
            folder
            for folder in self._stored_folders()
            if _get_partition_path(folder) not in retire
        ]
        version, new_folders = self._write(df, partition_by)
        self.publish(
            version,
            folders=retained_folders + new_folders,
            schema=df.schema.jsonValue(),
            **metadata,
        )

    def put_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append ``df`` under ``batch_id``. Writing the same batch again replaces it, so retries are idempotent."""
        version = self.next_version()
        folders = [
            folder
            for folder in self._stored_folders()
            if f"batch={batch_id}" not in folder.split("/")
        ]
        folders.append(f"{version}/batch={batch_id}")
        df.write.parquet(f"{self.path}/{folders[-1]}")
        self.publish(
            version,
            folders=folders,
            schema=add_batch_column(df.schema).jsonValue(),
            batch=batch_id,
        )

    def last_batch(self) -> int | None:
        """Return the batch ID recorded by the latest write, if any."""
        return (self.manifest() or {}).get("batch")

    def _stored_folders(self) -> list[str]:
        return (self.manifest() or {}).get("folders", [])

    def _write(
        self, df: DataFrame, partition_by: Sequence[str]
    ) -> tuple[str, list[str]]:
        """Write a new version without publishing it, and return its name and folders."""
        version = self.next_version()
        # Rebalance to avoid small files in each partition and to split skewed partitions across tasks.
        rebalanced_df = df.hint("rebalance", *partition_by) if partition_by else df
        rebalanced_df.write.parquet(
            f"{self.path}/{version}", partitionBy=list(partition_by)
        )
        folders = [version]
        for _ in partition_by:
            folders = [
                f"{parent}/{name}"
                for parent in folders
                for name in self._folder.names(parent)
                if "=" in name
            ]
        return version, folders

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_empty_dataframe(self.spark, schema)
        # With the table root as basePath, partition discovery would override any data column named ``version``.
        base_path = (
            self.path
            if _get_partition_path(folders[0])
            else f"{self.path}/{folders[0]}"
        )
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        df = reader.parquet(*(f"{self.path}/{folder}" for folder in folders))
        return df.selectExpr(*(f"`{name}`" for name in schema.names))


class TableSet(VersionedOutput):
    """A group of Parquet tables that share one manifest, so that they are replaced atomically."""

    def replace(self, **tables: DataFrame) -> None:
        version = self.next_version()
        for name, df in tables.items():
            df.write.parquet(f"{self.path}/{version}/{name}")
        self.publish(
            version,
            schemas={name: df.schema.jsonValue() for name, df in tables.items()},
        )

    def read(self, name: str) -> DataFrame:
        manifest = self.manifest()
        if manifest is None:
            raise FileNotFoundError(f"No tables have been published at {self.path}")
        reader = self.spark.read.schema(StructType.fromJson(manifest["schemas"][name]))
        return reader.parquet(f"{self.path}/{manifest['folders'][0]}/{name}")


class OutputStore:
    """The output folder of a job. Defaults to a new folder in the shared scratch space."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/") if path else new_scratch_path(spark, "output")

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.path}/{name}")

    def table_set(self, name: str) -> TableSet:
        return TableSet(self.spark, f"{self.path}/{name}")

    def output(self, name: str) -> VersionedOutput:
        return VersionedOutput(self.spark, f"{self.path}/{name}")
