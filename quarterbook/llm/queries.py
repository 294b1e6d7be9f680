"""Queries that run each corpus operator with its production settings over a full table in an input directory.

The results contain counts and digests instead of texts and token ids, so two runs can be compared cheaply.
Call the operators directly for the full outputs.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from quarterbook.core.frames import with_columns, create_local_df
from quarterbook.llm import byte_bpe
from quarterbook.llm.corpus import read_corpus, select_texts
from quarterbook.llm.exact_duplicates import find_duplicates
from quarterbook.llm.host_quality import evaluate_documents
from quarterbook.llm.near_duplicates import find_near_duplicates
from quarterbook.llm.packing import pack
from quarterbook.llm.repeated_passages import remove_repeated_passages
from quarterbook.llm.secret_scan import SECRET_PATTERNS, find_secrets
from quarterbook.llm.sharding import assign_shards
from quarterbook.llm.tokenizing import ID_BYTES, tokenize_pieces
from quarterbook.llm.url_rules import apply_url_rules

SEQUENCE_LENGTH = 2048
N_SHARDS = 24
PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def packed_pieces(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed 2,048-token sequences, with a checksum of its token ids."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = tokenize_pieces(
        read_corpus(spark, input_dir), tokenizer_path, SEQUENCE_LENGTH
    )
    return pack(
        with_columns(pieces, ids_crc32="crc32(ids)").drop("ids"), SEQUENCE_LENGTH
    )


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles and a Jaccard threshold of 0.85."""
    return find_near_duplicates(read_corpus(spark, input_dir), width=3, threshold=0.85)


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality metrics, the rules it violates, its source's verdict and whether it is kept."""
    return evaluate_documents(read_corpus(spark, input_dir))


def token_round_trips(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and of the decoded text."""
    ranks = byte_bpe.read_ranks(resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir))
    token_id_bytes = [
        token_id.to_bytes(ID_BYTES, "little") for token_id in range(len(ranks))
    ]
    return byte_bpe.encode(read_corpus(spark, input_dir), ranks).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(byte_bpe.concat_token_bytes("ids", token_id_bytes), 256).alias(
            "ids_sha256"
        ),
        sha2(byte_bpe.decoded("ids", ranks), 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each page's host and path, the longest matching rule in ``URL_RULES``, and whether the page is allowed."""
    rules = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(
        read_corpus(spark, input_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def shard_assignments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's shard and slot in a deterministic shuffle, with its record size and text checksum.

    Shards are balanced by row count, as recorded in the ``law`` column. Changing the number of shards reassigns most
    rows, so ``grown_shard`` is always null.
    """
    metric_exprs = [
        "octet_length(text) + 8L AS size",
        "crc32(binary(text)) AS text_crc32",
    ]
    records = select_texts(read_corpus(spark, input_dir)).selectExpr(
        "doc_id", *metric_exprs, "'rows' AS law"
    )
    return with_columns(
        assign_shards(records, N_SHARDS, keys=["doc_id", "size", "text_crc32"]),
        grown_shard="int(NULL)",
    )


def exact_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return, for each document, the id retained among all documents with the same text, ignoring ASCII case."""
    return with_columns(
        find_duplicates(read_corpus(spark, input_dir)), text_sha256="lower(hex(digest))"
    ).drop("digest")


def repeated_passage_cuts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's words removed as repeats of 50-word passages in earlier documents, and hash the remainder."""
    cleaned = remove_repeated_passages(read_corpus(spark, input_dir), width=50)
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def secret_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of those matching known patterns."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return find_secrets(read_corpus(spark, input_dir)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in SECRET_PATTERNS
        ),
        f"sha2({format_spans(f'filter(spans, s -> s.kind IN {tuple(SECRET_PATTERNS)})')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )
