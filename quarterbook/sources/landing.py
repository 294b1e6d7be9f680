"""The landing zone: downloaded files, stored either in the ``landed_files`` table or in a directory.

Both backends expose a metadata-only ``catalog``. Jobs select files from it and then ``fetch`` them, so file content
is never shuffled during selection.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from quarterbook.core.folders import HadoopDirectory
from quarterbook.core.frames import aggregate, with_columns, ensure_min_partitions
from quarterbook.core.ordering import with_global_row_number
from quarterbook.sources.tables import table_exists, read_table
from quarterbook.sources.task_files import list_files, add_file_content

RAW_FOLDER = "raw"
CATALOG = ("file_id", "portal", "file_path", "modified_at")

# Broadcast threshold in bitmap words: about 100 MB in memory, enough for any subset of 128 million consecutive ids.
_BROADCAST_WORDS = 2_000_000


class TableLanding:
    """Landing zone backed by a table with one row per file."""

    def __init__(self, files: DataFrame):
        self._files = files
        self.catalog = files.select(*CATALOG)

    def sizes(self) -> DataFrame:
        return self._files.selectExpr(
            "file_path", "bigint(length(file_bytes)) AS size_bytes"
        )

    def fetch(self, chosen: DataFrame | None = None) -> DataFrame:
        """Return all files with their content, or one per row of ``chosen``, which may have duplicate ``file_id`` values.

        The selection is joined to the scan as a bitmap of 64 ids per word, to avoid shuffling file content.
        """
        if chosen is None:
            return ensure_min_partitions(self._files)
        word_index = "shiftright(file_id, 6)"
        bit_mask = "shiftleft(1L, int(file_id & 63))"
        counts = (
            with_columns(chosen, word=word_index)
            .repartition("word")
            .groupBy("word", "file_id")
            .count()
        )
        copies = with_columns(counts, copy="explode(sequence(1, count))")
        bitmap = aggregate(copies, ["word", "copy"], bits=f"bit_or({bit_mask})")
        count, min_id, max_id = chosen.selectExpr(
            "count(*)", "nvl(min(file_id), 0)", "nvl(max(file_id), 0)"
        ).first()
        if count <= _BROADCAST_WORDS or bitmap.count() <= _BROADCAST_WORDS:
            bitmap = broadcast(bitmap)
        # New files have the highest ids, so this range filter lets an incremental load skip old row groups.
        files_in_range = self._files.filter(col("file_id").between(min_id, max_id))
        joined = with_columns(files_in_range, word=word_index).join(bitmap, "word")
        return ensure_min_partitions(
            joined.filter(f"bits & {bit_mask} != 0").select(self._files.columns)
        )


class FolderLanding:
    """Landing zone backed by a directory tree, with files of any name or size.

    A ``manifest`` provides each file's id, portal, name, date and relative path (``stored_as``). Unlisted files are
    ignored. Listed files that are missing have no content, so they are reported as unreadable downstream. Without
    a manifest, ids are assigned in path order, which puts a portal's active entities before its cancelled ones.
    """

    def __init__(
        self, spark: SparkSession, path: str, manifest: DataFrame | None = None
    ):
        self.root = HadoopDirectory(spark, path).path
        if manifest is None:
            numbered = with_global_row_number(
                list_files(spark, self.root), ["stored_as"]
            ).withColumnRenamed("pos", "file_id")
            manifest = with_columns(
                numbered,
                portal="regexp_extract(stored_as, '(?s)^.*/', 0)",
                file_path="stored_as",
            )
        self.catalog = manifest

    def sizes(self) -> DataFrame:
        files = self.catalog
        if "size_bytes" not in files.columns:
            files = files.join(
                list_files(files.sparkSession, self.root), "stored_as", "left"
            )
        return files.selectExpr("file_path", "coalesce(size_bytes, 0) AS size_bytes")

    def fetch(self, chosen: DataFrame | None = None) -> DataFrame:
        """Return all files with their content, or one per row of ``chosen``. Unselected files are not opened."""
        selected = (
            self.catalog
            if chosen is None
            else self.catalog.join(chosen.select("file_id"), "file_id")
        )
        count = (self.catalog if chosen is None else chosen).count()
        return add_file_content(selected, self.root, count).select(
            *CATALOG, "file_bytes"
        )


type Landing = TableLanding | FolderLanding


def open_landing(spark: SparkSession, input_dir: str) -> Landing:
    """Open the ``landed_files`` table, falling back to the ``raw`` directory and its optional ``landing_manifest``."""
    if table_exists(spark, input_dir, "landed_files"):
        return TableLanding(read_table(spark, input_dir, "landed_files"))
    has_manifest = table_exists(spark, input_dir, "landing_manifest")
    manifest = (
        read_table(spark, input_dir, "landing_manifest") if has_manifest else None
    )
    return FolderLanding(spark, f"{input_dir}/{RAW_FOLDER}", manifest)


def read_landed_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read every landed file with its content, using the ``landed_files`` table schema."""
    return open_landing(spark, input_dir).fetch()
