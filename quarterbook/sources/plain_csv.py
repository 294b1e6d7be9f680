"""Read a directory's unarchived text files with Spark's native CSV reader, which splits large files across tasks.

That reader cannot validate a file as a whole, so each file is first streamed once to detect its header, its encoding
and whether it is *plain*: every line is one well-formed record. Only non-plain files need ``records.scan_files``.
"""

import csv
import io
import re
from collections.abc import Iterator
from functools import partial, reduce
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from quarterbook.core.frames import aggregate, with_columns, create_local_df
from quarterbook.core.workspace import materialize
from quarterbook.sources.records import NULL_VALUES
from quarterbook.sources.task_files import repartition_paths, resolve_arrow_filesystem

_CHUNK_BYTES = 1 << 22
_FIELD_PATTERN = rb'(?:"(?:[^"\r\n\0]++|"")*+"|[^";\r\n\0]*+)'
# Whitespace-only lines make a file non-plain: they count as records here, but Spark's reader would drop them.
_PLAIN_LINES_PATTERN = (
    rb"(?:\r?\n|(?![\0-\t\v- ]++(?:\n|\Z))%b(?:;%b){0,%b}+(?:\r?\n|\Z))*+"
)
_MAX_COLUMNS = 2000
# Paths that Spark's reader treats as hidden, rejects or interprets as a glob.
_UNSUPPORTED_PATH_PATTERN = r"r'(^|/)[_.]|[:*?\[\]{}\\]'"
_CHARSETS = {"utf-8": "UTF-8", "latin-1": "ISO-8859-1"}
_LAYOUT_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "stored_as": pa.string(),
        "encoding": pa.string(),
        "header": pa.list_(pa.string()),
    }
)


def detect_plain_layout(stream: IO[bytes]) -> dict | None:
    """Return the file's ``encoding`` and ``header``, or ``None`` if it is not plain."""
    chunk = first_line = stream.readline()
    header_line = first_line.removeprefix(b"\xef\xbb\xbf")
    if not header_line.strip() or len(header_line) > csv.field_size_limit():
        return None
    if not re.fullmatch(
        _PLAIN_LINES_PATTERN % (_FIELD_PATTERN, _FIELD_PATTERN, b"%d" % _MAX_COLUMNS),
        header_line,
    ):
        return None
    [columns] = csv.reader([header_line.decode("latin-1")], delimiter=";")
    lines_regex, encoding = (
        re.compile(
            _PLAIN_LINES_PATTERN
            % (_FIELD_PATTERN, _FIELD_PATTERN, b"%d" % (len(columns) - 1))
        ),
        "utf-8",
    )
    while chunk:
        try:
            chunk.decode(encoding)
        except UnicodeDecodeError:
            encoding = "latin-1"
        chunk = stream.read(_CHUNK_BYTES) + stream.readline()
        if not lines_regex.fullmatch(chunk):
            return None
    if encoding == "latin-1" and header_line != first_line:
        return None
    return {
        "encoding": encoding,
        "header": [column.encode("latin-1").decode(encoding) for column in columns],
    }


def _probe_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = resolve_arrow_filesystem(root)

    def probe_file(relative_path: str) -> dict | None:
        try:
            with io.BufferedReader(
                filesystem.open_input_file(f"{base_path}/{relative_path}")
            ) as stream:
                return detect_plain_layout(stream)
        except FileNotFoundError:
            return None

    for batch in batches:
        plain_files = [
            file | layout
            for file in batch.to_pylist()
            if (layout := probe_file(file["stored_as"]))
        ]
        yield pa.RecordBatch.from_pylist(plain_files, _LAYOUT_SCHEMA)


def find_plain_files(paths: DataFrame, root: str) -> DataFrame:
    """Probe the ``stored_as`` paths under ``root``; return the plain files with ``file_id``, ``encoding`` and ``header``."""
    supported_paths = paths.filter(
        f"stored_as NOT RLIKE {_UNSUPPORTED_PATH_PATTERN}"
    ).select("file_id", "stored_as")
    repartitioned = repartition_paths(supported_paths, supported_paths.count())
    return materialize(
        repartitioned.mapInArrow(
            partial(_probe_files, root), from_arrow_schema(_LAYOUT_SCHEMA)
        )
    )


def _read_file_group(
    spark: SparkSession, root: str, encoding: str, width: int, file_names: list[str]
) -> DataFrame:
    columns = [f"c{index}" for index in range(width)]
    escaped_root = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", root)
    reader = spark.read.schema(", ".join(f"{column} string" for column in columns))
    df = reader.csv(
        [f"{escaped_root}/{name}" for name in file_names],
        sep=";",
        escape='"',
        encoding=_CHARSETS[encoding],
    )
    cell_exprs = ", ".join(
        f"IF({column} IN {NULL_VALUES}, NULL, {column})" for column in columns
    )
    path_expr = "url_decode(replace(_metadata.file_path, '+', '%2B'))"
    return df.selectExpr(
        f"substr({path_expr}, {len(root) + 2}) AS stored_as",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS serial",
        f"array({cell_exprs}) AS cells",
    )


def read_plain_files(layouts: DataFrame, root: str) -> DataFrame:
    """Read the files from ``find_plain_files`` as ``file_id``, ``row_pos``, ``encoding``, ``header`` and ``cells``.

    Runs one scan per encoding and column count. As with any file scan, paths are collected to the driver for planning.
    """
    spark = layouts.sparkSession
    file_groups = aggregate(
        with_columns(layouts, width="size(header)"),
        ["encoding", "width"],
        names="collect_list(stored_as)",
    )
    empty_df = create_local_df(
        spark, [], "stored_as string, split bigint, serial bigint, cells array<string>"
    )
    lines = materialize(
        reduce(
            DataFrame.union,
            (_read_file_group(spark, root, *group) for group in file_groups.collect()),
            empty_df,
        )
    )
    splits = aggregate(
        lines, ["stored_as", "split"], first_serial="min(serial)", n_lines="count(*)"
    )
    offsets = with_columns(
        splits,
        shift="sum(n_lines) OVER (PARTITION BY stored_as ORDER BY split) - n_lines - first_serial",
    )
    numbered = with_columns(
        lines.join(offsets.join(layouts, "stored_as"), ["stored_as", "split"]),
        row_pos="serial + shift",
    )
    return numbered.filter("row_pos > 0").select(
        "file_id", "row_pos", "encoding", "header", "cells"
    )
