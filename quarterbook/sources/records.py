"""Distributed scans of CSV files, workbooks and ZIP archives, reading all cells as strings.

The input has one row per file, with its content in ``file_bytes`` and ``csv``, ``xlsx`` or ``zip`` in
``file_format``. All other columns are lineage columns and are passed through. Files are decoded into *blocks*:
rows that hold a header and a bounded number of records. Header rules therefore run once per block rather than
once per record.

Each file must be decompressed and validated by a single task. If its text is longer than one block, that task
only splits it into *chunks* (the ``piece`` column), which are then parsed, filtered and materialized in parallel.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from quarterbook.core.frames import with_columns_no_pushdown, with_columns
from quarterbook.core.workspace import materialize
from quarterbook.sources import decoding

# Cell values that are read as null.
NULL_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_RECORDS_PER_BATCH = 10_000
_CHUNKS_PER_TASK = 50
_FIELD_DEFAULTS = {"member_name": "", "status": "loaded", "n_records": 0}
_BLOCK_SCHEMA = pa.schema(
    {
        "member_name": pa.string(),
        "status": pa.string(),
        "encoding": pa.string(),
        "header": pa.list_(pa.string()),
        "n_records": pa.int64(),
        "first_pos": pa.int64(),
        "records": pa.list_(pa.list_(pa.string())),
        "piece": pa.binary(),
    }
)
_PROBE_SCHEMA = pa.schema(
    {
        "member_name": pa.string(),
        "size_bytes": pa.int64(),
        "has_bom": pa.bool_(),
        "first_bad_offset": pa.int64(),
    }
)


class ScanResult(NamedTuple):
    """The parsed records, plus one load status row per file or archive member."""

    rows: DataFrame
    statuses: DataFrame


def _replace_null_values(
    records: pa.ListArray, null_values: Sequence[str]
) -> pa.ListArray:
    cells = records.values.values
    cells = pc.if_else(pc.is_in(cells, pa.array(null_values, pa.string())), None, cells)
    return pa.ListArray.from_arrays(
        records.offsets, pa.ListArray.from_arrays(records.values.offsets, cells)
    )


def _flat_map_files(
    files_df: DataFrame,
    func: Callable[[str, bytes], Iterator[dict]],
    schema: pa.Schema,
    null_values: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to each file and return one row per result, emitted in Arrow batches of bounded size."""
    lineage_schema = files_df.drop("file_format", "file_bytes").schema
    lineage_columns = lineage_schema.names

    def build_batch(
        input_batch: pa.RecordBatch, indices: list[int], results: list[dict]
    ) -> pa.RecordBatch:
        columns = dict(
            zip(schema.names, pa.RecordBatch.from_pylist(results, schema).columns)
        )
        if null_values:
            columns["records"] = _replace_null_values(columns["records"], null_values)
        return pa.record_batch(
            {name: input_batch[name].take(indices) for name in lineage_columns}
            | columns
        )

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices, results, batch_size = [], [], 0
            for index, (file_format, data) in enumerate(
                zip(batch["file_format"], batch["file_bytes"])
            ):
                for result in func(file_format.as_py(), data.as_py()):
                    indices.append(index)
                    results.append(_FIELD_DEFAULTS | result)
                    batch_size += 1 + max(
                        results[-1]["n_records"], len(result.get("records", ()))
                    )
                    if batch_size >= _RECORDS_PER_BATCH:
                        yield build_batch(batch, indices, results)
                        indices, results, batch_size = [], [], 0
            if results:
                yield build_batch(batch, indices, results)

    return files_df.mapInArrow(
        flat_map_batches, StructType([*lineage_schema, *from_arrow_schema(schema)])
    )


def decode_blocks(
    files_df: DataFrame, null_values: Sequence[str] = NULL_VALUES
) -> DataFrame:
    """Decode files into blocks. Text is read as UTF-8; any invalid byte makes the whole file fall back to Latin-1.

    A readable table has status ``loaded``. Anything else produces a single row with no records and status
    ``unreadable`` (missing header, unclosed quote, over-long record or corrupt workbook), ``ignored`` (unsupported
    member type), ``bad_archive`` or ``no_members``. ``member_name`` is empty for files that are not in an archive.
    """
    return _flat_map_files(files_df, decoding.file_blocks, _BLOCK_SCHEMA, null_values)


def probe_encodings(files_df: DataFrame) -> DataFrame:
    """Return the size, encoding and first invalid UTF-8 offset of each text file or text archive member."""
    probes_df = _flat_map_files(files_df, decoding.encoding_probes, _PROBE_SCHEMA)
    return with_columns(
        probes_df, encoding="IF(first_bad_offset IS NULL, 'utf-8', 'latin-1')"
    )


def cell(name: str, header: str = "header") -> str:
    """Return a SQL expression for a record's value in the first column called ``name``, or null if there is none."""
    return f"get(cells, int(array_position({header}, '{name}')) - 1)"


def _decode_chunks(
    chunks_df: DataFrame, num_chunks: int, null_values: Sequence[str]
) -> DataFrame:
    """Parse each chunk into the records of its block, reusing the existing block metadata."""
    num_partitions = max(
        num_chunks // _CHUNKS_PER_TASK,
        min(num_chunks, chunks_df.sparkSession.sparkContext.defaultParallelism),
    )
    files_df = chunks_df.repartition(num_partitions).selectExpr(
        "block", "'csv' AS file_format", "piece AS file_bytes"
    )
    return _flat_map_files(
        files_df, decoding.piece_blocks, _BLOCK_SCHEMA, null_values
    ).selectExpr("block.*", "records", "piece")


def scan_files(
    files_df: DataFrame,
    columns: Mapping[str, str],
    where: str = "true",
    check: Callable[[DataFrame], DataFrame] = lambda blocks_df: blocks_df,
    null_values: Sequence[str] = NULL_VALUES,
) -> ScanResult:
    """Read one row per record matching ``where``, with its lineage, ``member_name``, ``row_pos`` and ``columns``.

    ``check`` may add columns to the blocks or set a status other than ``loaded``. ``columns`` and ``where`` are
    SQL expressions over the block's columns and the record's ``cells``. Files are decoded only once: the selected
    columns are materialized together with one status row per table and any chunks that still need parsing.
    """
    lineage_columns = [
        *files_df.drop("file_format", "file_bytes").columns,
        "member_name",
    ]

    def materialize_records(blocks_df: DataFrame) -> DataFrame:
        block_expr = f"struct({', '.join(blocks_df.drop('records', 'piece').columns)})"
        loaded_df = with_columns(
            blocks_df,
            **{
                name: f"IF(status = 'loaded', {name}, NULL)"
                for name in ("records", "piece")
            },
        )
        records_df = loaded_df.selectExpr(
            "*", "posexplode_outer(records) AS (place, cells)"
        )
        flagged_df = with_columns(
            with_columns_no_pushdown(
                records_df, is_wanted=f"cells IS NOT NULL AND {where}"
            ),
            row_pos="first_pos + place",
            has_status="piece IS NULL AND coalesce(first_pos, 1) + coalesce(place, 0) = 1",
        )
        return materialize(
            flagged_df.filter(
                "is_wanted OR has_status OR piece IS NOT NULL"
            ).selectExpr(
                *lineage_columns,
                "row_pos",
                *(f"{expr} AS {name}" for name, expr in columns.items()),
                "is_wanted",
                "IF(has_status, status, NULL) AS status",
                "IF(status = 'loaded', n_records, 0) AS n_records",
                f"IF(piece IS NULL, NULL, {block_expr}) AS block",
                "piece",
            )
        )

    materialized_df = materialize_records(check(decode_blocks(files_df, null_values)))
    chunks_df = materialized_df.filter("block IS NOT NULL").select("block", "piece")
    if num_chunks := chunks_df.count():
        materialized_df = materialized_df.union(
            materialize_records(_decode_chunks(chunks_df, num_chunks, null_values))
        )
    return ScanResult(
        rows=materialized_df.filter("is_wanted").selectExpr(
            *lineage_columns, "row_pos", *columns
        ),
        statuses=materialized_df.filter("status IS NOT NULL").selectExpr(
            *lineage_columns, "status", "n_records"
        ),
    )
