"""Shared utilities for corpus operators: reading tables, identifying rows and applying Python functions to texts.

A documents table needs an integer ``doc_id`` column and a ``text`` column. Both may contain nulls and duplicates.
"""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from quarterbook.core.frames import aggregate, with_columns
from quarterbook.core.ordering import first_per_group, with_global_row_number
from quarterbook.core.workspace import materialize
from quarterbook.sources.tables import get_table_path

TEXT = "coalesce(string(text), '')"

# Equal only for rows with the same id and text. Using a struct makes it a null-safe join key when the id is null.
ROW_KEY = f"struct(bigint(doc_id) AS doc_id, xxhash64({TEXT}) AS text_hash)"

_BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BITMAP_WORDS = 1 << 21


def read_corpus(
    spark: SparkSession, input_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(get_table_path(input_dir, name))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT} AS text")


def nest_columns(rows: DataFrame, **columns: str) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with intermediate columns, then add ``columns``."""
    return rows.selectExpr(
        "struct(*) AS row", *(f"{sql} AS {name}" for name, sql in columns.items())
    )


def unnest_columns(rows: DataFrame, *result_columns: str) -> DataFrame:
    """Reverse ``nest_columns`` and append ``result_columns``, which replace any original columns of the same name."""
    original_columns = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in original_columns), *result_columns
    )


def flag_candidate_ids(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add ``marked``: true if the id in ``row_key`` appears in ``candidates``, and usually false or null otherwise.

    A bitmap of the ids is broadcast, so the rows are not shuffled. Its size is bounded: ids wrap around after
    134 million, which only adds false positives for the exact join that must follow.
    """
    word_index = f"pmod(shiftright(coalesce(row_key.doc_id, 0), 6), {_BITMAP_WORDS})"
    mask = "shiftleft(1L, int(coalesce(row_key.doc_id, 0) & 63))"
    bitmap = aggregate(
        with_columns(candidates, word=word_index), ["word"], bits=f"bit_or({mask})"
    )
    return with_columns(
        with_columns(rows, word=word_index).join(broadcast(bitmap), "word", "left"),
        marked=f"bits & {mask} != 0",
    )


def fetch_texts(docs: DataFrame, row_keys: DataFrame) -> DataFrame:
    """Join ``text`` by ``row_key`` onto a materialized table that references a small fraction of the documents."""
    candidates = flag_candidate_ids(
        docs.selectExpr(f"{ROW_KEY} AS row_key", f"{TEXT} AS text"), row_keys
    ).filter("marked")
    return candidates.select("row_key", "text").join(row_keys, "row_key")


def select_kept_rows(docs: DataFrame, flagged: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each ``row_key`` that is ``kept`` in ``flagged``, which has a row per document.

    Kept rows without duplicates bypass the shuffle. Only the remaining rows are joined with their keep flags, and
    duplicates are reduced before they are shuffled.
    """
    key_flags = materialize(
        aggregate(flagged, ["row_key"], kept="bool_or(kept)", repeated="count(*) > 1")
    )
    non_text_columns = ", ".join(
        [
            "0",
            *(
                "`{}`".format(name.replace("`", "``"))
                for name in docs.columns
                if name != "text"
            ),
        ]
    )
    keyed = nest_columns(
        docs, row_key=ROW_KEY, tie_break=f"xxhash64(string(struct({non_text_columns})))"
    )
    rows = flag_candidate_ids(keyed, key_flags.filter("repeated OR NOT kept"))
    candidates = first_per_group(rows.filter("marked"), ["row_key"], ["tie_break"])
    kept_candidates = candidates.join(
        key_flags.filter("kept").select("row_key"), "row_key", "semi"
    )
    return unnest_columns(
        rows.filter("marked IS NOT TRUE")
        .select("row")
        .union(kept_candidates.select("row"))
    )


def assign_row_ids(
    rows: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Materialize the rows with a unique ``row_id``; return them and a table of each id's ``pos`` under ``order_by``.

    Only the sort keys are sorted. The id breaks ties, so even rows with equal keys are spread over many tasks.
    """
    materialized = materialize(rows.withColumn("row_id", monotonically_increasing_id()))
    sort_keys = materialized.select("row_id", *(term.split()[0] for term in order_by))
    return materialized, with_global_row_number(sort_keys, [*order_by, "row_id"])


def each_value(column: pa.Array | pa.ChunkedArray) -> Iterator:
    """Iterate lazily over the values of an Arrow column, to avoid copying a whole batch of long texts."""
    return (value.as_py() for value in column)


def iter_texts(
    batches: Iterable[pa.RecordBatch], key: str = "doc_id"
) -> Iterator[tuple]:
    """Yield each row's ``key`` and the UTF-8 bytes of its ``text``."""
    for batch in batches:
        yield from zip(
            batch[key].to_pylist(), each_value(batch["text"].cast(pa.large_binary()))
        )


def make_arrow_table_builder(schema: str) -> Callable[[list[tuple]], pa.Table]:
    """Return a function, for use inside tasks, that converts tuples to an Arrow table with the given schema."""
    row_type = to_arrow_type(DataType.fromDDL(schema))
    return lambda rows: pa.Table.from_struct_array(pa.array(rows, row_type))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Default to small Arrow batches, since each is copied several times off-heap. An explicit setting is preserved."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def _release_memory() -> None:
    """Release freed memory to the OS. Python workers are reused and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def map_batches(
    rows: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterator], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with small batches suited to text, releasing unused memory at the end of each task."""
    _limit_arrow_batch_size(rows.sparkSession)

    def apply_and_release(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_memory()

    return rows.mapInArrow(apply_and_release, schema)


def map_to_rows(
    rows: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterator], schema: str
) -> DataFrame:
    """Apply a function that maps a partition's Arrow batches to tuples, buffering its output in size-bounded batches."""
    to_table = make_arrow_table_builder(schema)

    def apply_and_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in func(batches):
            buffer.append(row)
            buffer_bytes += sum(map(sys.getsizeof, row))
            if buffer_bytes >= _BATCH_BYTES:
                yield from to_table(buffer).to_batches()
                buffer, buffer_bytes = [], 0
        if buffer:
            yield from to_table(buffer).to_batches()

    return map_batches(rows, apply_and_batch, schema)


def apply_text_udf(func: Callable[[bytes], object], result_type: str) -> Column:
    """Return a column that applies ``func`` to the UTF-8 bytes of each ``text`` using an Arrow UDF."""
    _limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (
            pa.array([func(text) for text in each_value(texts)], arrow_type)
            for texts in batches
        )
        _release_memory()

    return arrow_udf(apply_to_texts, spark_type)(expr(f"binary({TEXT})"))
