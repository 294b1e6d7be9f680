"""Pipeline that filters, deduplicates, redacts and packs raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output and the input directory. Its result is materialized as
Parquet in the shared scratch directory, so losing an executor never recomputes an earlier stage.

Null and empty texts fail the quality rules, and exact deduplication keeps one copy of duplicate rows. Each stage can
also run standalone on such rows, with the behavior documented by its operator. All stages but the last preserve their
input columns, regardless of name, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quarterbook.core.frames import with_columns
from quarterbook.core.workspace import materialize_step
from quarterbook.llm.corpus import read_corpus
from quarterbook.llm.exact_duplicates import drop_duplicates
from quarterbook.llm.host_quality import drop_rejected
from quarterbook.llm.near_duplicates import drop_near_duplicates
from quarterbook.llm.packing import pack
from quarterbook.llm.queries import (
    PACKING_TOKENIZER,
    SEQUENCE_LENGTH,
    resolve_tokenizer_path,
)
from quarterbook.llm.secret_scan import redact_secrets
from quarterbook.llm.tokenizing import tokenize_pieces


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a base quality rule or come from a rejected source."""
    return drop_rejected(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (at least 80% similarity on five-word shingles), keeping the smallest id."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` for changed documents. No rows are dropped."""
    return redact_secrets(docs, length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a training sequence."""
    chunks_df = tokenize_pieces(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_LENGTH
    )
    return pack(with_columns(chunks_df, ids_crc32="crc32(ids)"), SEQUENCE_LENGTH)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("secret_scan", hide_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_step(partial(stage, spark, docs, sf_dir))
    return docs
