"""Byte-level BPE using a tiktoken rank file, with merging and decoding done by Spark's higher-order functions.

Python only pre-tokenizes the texts and lists the distinct words in each block of documents. Spark applies the ranked
merges to each distinct word and looks up every occurrence in the result, so the texts are never shuffled. A bounded
list of common words is encoded once up front, which lets each block skip most of its words without changing the output.
"""

import base64
import heapq
import json
import string
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, desc, from_json, lit, transform

from quarterbook.core.frames import estimate_size_bytes, ensure_min_partitions
from quarterbook.llm.corpus import iter_texts, map_batches, select_texts
from quarterbook.llm.words import dictionary_encode_chunks, iter_blocks

# Pre-tokenization pattern used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# That pattern always splits between a visible character and a space, and between a letter and punctuation or a newline.
_SAFE_SPLIT_BOUNDARIES = {
    bytes(range(0x21, 0x7F)): b" ",
    string.ascii_letters.encode(): f"{string.punctuation}\n".encode(),
}
# Matches the UTF-8 bytes of an optional space followed by Latin-1 letters.
_LATIN_WORD = r"^ ?(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+$"

BLOCK_BYTES = 6 << 20
MAX_COMMON_WORDS = 500_000

# Common words come from a sample of about this much stored text. Their length is capped to bound the broadcast size.
_SAMPLE_BYTES = 64 << 20
_MAX_COMMON_WORD_BYTES = 32

# The SQL implementation copies the word on every merge. Longer words use an equivalent O(n log n) heap-based merge.
MAX_SQL_WORD_BYTES = 255

_BLOCK_SCHEMA = """words array<struct<text: string, bytes: array<smallint>, ids: array<int>>>,
    docs array<struct<doc_id: bigint, word_numbers: array<int>>>"""
_WORD_IDS_SCHEMA = pa.schema({"text": pa.string(), "ids": pa.list_(pa.int32())})

# During merging, a word is an array of adjacent token pairs (``joints`` in the SQL). Each pair is bit-packed into one
# integer: merge rank, pair index, left id and right id. The minimum is therefore the next pair to merge. The largest id
# is a sentinel for the word boundary, and the largest rank is a sentinel for "no merge".
_ID_BITS, _INDEX_SHIFT, _RANK_SHIFT = 18, 36, 44
_BOUNDARY_ID = (1 << _ID_BITS) - 1
_NO_MERGE = _BOUNDARY_ID << _RANK_SHIFT
_INDEX_INCREMENT = 1 << _INDEX_SHIFT
_INDEX_MASK = MAX_SQL_WORD_BYTES << _INDEX_SHIFT

# Spark map lookups are linear scans, so the rank map is split into a prime number of small hash buckets.
_RANK_BUCKETS = 16_381


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file, where each line holds a Base64-encoded token and its rank, which is also its id."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _json_literal(value: list, json_type: str, spark_type: str) -> Column:
    """Build a large constant from JSON, so it is a single plan node that the optimizer folds into one literal."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), json_type).cast(
        spark_type
    )


def _build_rank_map(ranks: dict[bytes, int]) -> Column:
    buckets = [{} for _ in range(_RANK_BUCKETS)]
    for token, rank in ranks.items():
        for split_at in range(1, len(token)):
            if token[:split_at] in ranks and token[split_at:] in ranks:
                pair = ranks[token[:split_at]] << _ID_BITS | ranks[token[split_at:]]
                buckets[pair % _RANK_BUCKETS][pair] = rank << _RANK_SHIFT | pair
    return _json_literal(
        buckets, "array<map<string, bigint>>", "array<map<bigint, bigint>>"
    )


def _let(name: str, value: str, body: str) -> str:
    """Return SQL that binds ``value`` once to ``name`` in ``body``. Unlike ``transform``, ``aggregate`` avoids a copy."""
    return f"aggregate(array(), {value}, (same, unused) -> same, {name} -> {body})"


def _lookup_pair_rank(pair: str) -> str:
    return _let(
        "pair",
        pair,
        f"coalesce(ranks[int(pair % {_RANK_BUCKETS}L)][pair], {_NO_MERGE}L | pair)",
    )


def _bpe_merge_sql(word: str) -> str:
    """Return SQL for the token ids of ``word``, an array of byte values. Needs ``byte_ids`` and ``ranks`` in scope."""
    pair = f"shiftleft(IF(i = 0, {_BOUNDARY_ID}L, byte_ids[{word}[i - 1]]), {_ID_BITS}) | byte_ids[b]"
    packed_pair = f"{_lookup_pair_rank(pair)} | shiftleft(bigint(i), {_INDEX_SHIFT})"
    initial_pairs = f"transform(array_append({word}, 256S), (b, i) -> {packed_pair})"

    merged_id = f"shiftright(best, {_RANK_SHIFT})"
    left_pair = _lookup_pair_rank(
        f"(joint & {_BOUNDARY_ID << _ID_BITS}L) | {merged_id}"
    )
    right_pair = _lookup_pair_rank(
        f"shiftleft({merged_id}, {_ID_BITS}) | (joint & {_BOUNDARY_ID}L)"
    )
    updated_pairs = f"""transform(array_remove(joints, best), (joint, i) -> IF(
        i <= left_index,
        IF(i < left_index, joint, {left_pair} | (joint & {_INDEX_MASK}L)),
        IF(i > left_index + 1, joint - {_INDEX_INCREMENT}L, {right_pair} | (best & {_INDEX_MASK}L))))"""
    merge_best = _let(
        "left_index",
        f"int(shiftright(best & {_INDEX_MASK}L, {_INDEX_SHIFT})) - 1",
        updated_pairs,
    )
    merge_step = _let(
        "best", "array_min(joints)", f"IF(best < {_NO_MERGE}L, {merge_best}, joints)"
    )
    ids = f"array_remove(transform(joints, joint -> int(joint & {_BOUNDARY_ID}L)), {_BOUNDARY_ID})"
    return f"aggregate({word}, {initial_pairs}, (joints, b) -> {merge_step}, joints -> {ids})"


def merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a word that is too long for the SQL implementation, using a heap to produce the same token ids."""
    ends = list(range(1, len(word) + 1))
    prev_starts = list(range(-1, len(word)))
    heap = [
        (ranks[pair], i, i + 1, i + 2)
        for i in range(len(word) - 1)
        if (pair := word[i : i + 2]) in ranks
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (candidate := word[prev_starts[start] : end]) in ranks:
            heapq.heappush(heap, (ranks[candidate], prev_starts[start], start, end))
        if end < len(word) and (candidate := word[start : ends[end]]) in ranks:
            heapq.heappush(heap, (ranks[candidate], start, end, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def pretokenize_texts(texts: list[bytes]) -> tuple[pa.Array, pa.ListArray]:
    """Return the distinct ``SPLIT_PATTERN`` matches in the texts, and each text as a list of indices into them.

    The texts are first split into chunks at guaranteed match boundaries. The pattern then runs once per distinct chunk,
    skipping chunks that are already known to be a single word.
    """
    chunks = dictionary_encode_chunks(texts, _SAFE_SPLIT_BOUNDARIES)
    is_word = pc.match_substring_regex(chunks.distinct, _LATIN_WORD)
    simple_words = chunks.distinct.filter(is_word).cast(pa.string())
    find_words = regex.compile(SPLIT_PATTERN).findall
    matches = []
    offsets = list(range(len(simple_words) + 1))
    for chunk in chunks.distinct.filter(pc.invert(is_word)).to_numpy(
        zero_copy_only=False
    ):
        matches += find_words(chunk.decode(errors="replace"), concurrent=False)
        offsets.append(len(simple_words) + len(matches))
    words = pa.concat_arrays(
        [simple_words, pa.array(matches, pa.string())]
    ).dictionary_encode()
    chunk_positions = pc.rank(is_word, "descending", tiebreaker="first").to_numpy() - 1
    word_indices = (
        pa.ListArray.from_arrays(offsets, words.indices)
        .take(chunk_positions)
        .take(chunks.numbers)
    )
    return words.dictionary, pa.ListArray.from_arrays(
        word_indices.offsets.take(chunks.starts), word_indices.values
    )


def _build_block_row(
    doc_ids: list,
    words: pa.Array,
    word_indices: pa.ListArray,
    ranks: dict[bytes, int],
    common: pa.Table,
) -> pa.RecordBatch:
    """Build one row for a block of pre-tokenized texts. Each word has either its ``ids`` or the ``bytes`` to encode."""
    common_in_block = common.filter(pc.is_in(common["text"], words))
    long_words = words.filter(pc.greater(pc.binary_length(words), MAX_SQL_WORD_BYTES))
    long_word_ids = [
        merge_long_word(word.encode(), ranks) for word in long_words.to_pylist()
    ]
    encoded = pa.concat_tables(
        [
            common_in_block,
            pa.table([long_words, long_word_ids], schema=common_in_block.schema),
        ]
    )
    ids = encoded["ids"].take(pc.index_in(words, encoded["text"])).combine_chunks()

    pending = pc.if_else(ids.is_null(), words, "")
    offsets = np.append(0, pc.binary_length(pending).to_numpy().cumsum())
    byte_values = np.frombuffer(
        "".join(pending.to_numpy(zero_copy_only=False)).encode(), np.uint8
    ).astype(np.int16)
    struct_fields = {
        "words": {
            "text": pending,
            "bytes": pa.ListArray.from_arrays(offsets, byte_values),
            "ids": ids,
        },
        "docs": {"doc_id": pa.array(doc_ids, pa.int64()), "word_numbers": word_indices},
    }
    structs = {
        name: pa.record_batch(columns).to_struct_array()
        for name, columns in struct_fields.items()
    }
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(rows)], rows)
            for name, rows in structs.items()
        }
    )


def _build_blocks(
    texts: DataFrame,
    ranks: dict[bytes, int],
    block_bytes: int,
    common: Broadcast | None = None,
) -> DataFrame:
    def build_block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_table = common.value if common else _WORD_IDS_SCHEMA.empty_table()
        for doc_ids, block in iter_blocks(iter_texts(batches), block_bytes):
            yield _build_block_row(
                doc_ids, *pretokenize_texts(block), ranks, common_table
            )

    return map_batches(ensure_min_partitions(texts), build_block_rows, _BLOCK_SCHEMA)


def _encode_common_words(
    blocks: DataFrame, constants: dict[str, Column], max_words: int
) -> pa.Table:
    """Return up to ``max_words`` of the short words that occur in the most blocks, with their token ids."""
    words = blocks.selectExpr("inline(words)").filter(
        f"size(bytes) BETWEEN 1 AND {_MAX_COMMON_WORD_BYTES}"
    )
    top_words = (
        words.groupBy("text", "bytes").count().orderBy(desc("count")).limit(max_words)
    )
    repartitioned = top_words.repartition(
        blocks.sparkSession.sparkContext.defaultParallelism
    ).withColumns(constants)
    encoded = repartitioned.selectExpr(
        "text", f"{_let('ranks', 'rank_map', _bpe_merge_sql('bytes'))} AS ids"
    )
    return encoded.toArrow().cast(_WORD_IDS_SCHEMA)


def encode(
    docs: DataFrame,
    ranks: dict[bytes, int],
    block_bytes: int = BLOCK_BYTES,
    common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Tokenize each row into ``doc_id`` and ``ids``, matching tiktoken's ``encode_ordinary``.

    Within each word, the adjacent pair that forms the lowest-ranked token is merged, leftmost first, until no merge
    applies. ``ranks`` must contain every single byte and only tokens reachable by merging, as trained vocabularies do.
    Up to ``common_words`` words from a sample are encoded up front and broadcast; this only affects performance.

    Null or empty texts produce no ids, and special token strings are treated as ordinary text. Long texts are not
    truncated; a task holds ``block_bytes`` of text plus one document. Null ids, duplicate ids and duplicate rows pass
    through. Other columns are ignored, and empty input gives an empty result.
    """
    if max(ranks.values()) >= _BOUNDARY_ID:
        raise ValueError(f"Ranks must be below {_BOUNDARY_ID}")
    byte_ids = [*(ranks[bytes([value])] for value in range(256)), _BOUNDARY_ID]
    constants = {
        "byte_ids": _json_literal(byte_ids, "array<bigint>", "array<bigint>"),
        "rank_map": _build_rank_map(ranks),
    }
    to_blocks = partial(_build_blocks, ranks=ranks, block_bytes=block_bytes)
    sample = select_texts(docs).sample(
        min(_SAMPLE_BYTES / max(estimate_size_bytes(docs), 1), 0.1), seed=0
    )
    common = _encode_common_words(to_blocks(sample), constants, common_words)
    blocks = to_blocks(
        select_texts(docs), common=docs.sparkSession.sparkContext.broadcast(common)
    )

    word_ids = _let(
        "ranks",
        "rank_map",
        f"transform(words, word -> coalesce(word.ids, {_bpe_merge_sql('word.bytes')}))",
    )
    token_ids = "flatten(transform(doc.word_numbers, number -> word_ids[number]))"
    encoded = _let(
        "word_ids",
        word_ids,
        f"transform(docs, doc -> struct(doc.doc_id AS doc_id, {token_ids} AS ids))",
    )
    return blocks.withColumns(constants).selectExpr(f"inline({encoded})")


def concat_token_bytes(ids: str, token_bytes: Sequence[bytes]) -> Column:
    """Concatenate ``token_bytes[id]`` for every id in an array column."""
    vocab = _json_literal(
        [base64.b64encode(token).decode() for token in token_bytes],
        "array<binary>",
        "array<string>",
    )
    # ``array_join`` is linear, whereas folding with ``concat`` is quadratic. The casts don't validate or alter the bytes.
    return array_join(transform(ids, lambda token_id: vocab[token_id]), "").cast(
        "binary"
    )


def decoded(ids: str, ranks: dict[bytes, int]) -> Column:
    """Decode an array column of token ids to bytes, or null for a null array. Ranks must be contiguous from 0."""
    if any(
        rank - prev_rank != 1
        for prev_rank, rank in pairwise([-1, *sorted(ranks.values())])
    ):
        raise ValueError("Ranks must run from 0 without gaps")
    return concat_token_bytes(ids, sorted(ranks, key=ranks.get))
