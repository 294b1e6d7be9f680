"""Cross-document passage deduplication with a count-min sketch prefilter.

Documents are hash-partitioned into blocks of bounded size, and each block makes two rounds of requests to the shards:

1. Find candidate duplicate windows. The blocks' sketches are merged per shard. A count-min sketch never
   underestimates, so there are no false negatives, and this round costs under three bytes per window.
2. Find the candidates that also occur under a smaller ``doc_id``. Only candidates are grouped exactly, by 128-bit
   digest.

Each block deduplicates its windows before sending them, so even the most frequent passage adds only one entry per block
to any task. Responses are bitmaps in request order, which a block can recompute from its documents.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from quarterbook.core.frames import with_columns
from quarterbook.llm.corpus import iter_texts, make_arrow_table_builder, select_texts
from quarterbook.llm.count_min import SketchLayout, PartitionSketch, merge_and_answer
from quarterbook.llm.words import (
    run_start_mask,
    iter_runs,
    iter_text_segments,
    hash_windows,
    hash_words,
)

BLOCK_BYTES = 4 << 20

# The sketch is sized from the total text bytes. At about six bytes per word, its false positive rate is about 5%.
_BYTES_PER_CELL = 1.5
_SKETCH_DEPTH = 2
# Each block sends one message per shard, so the shard count scales with the corpus to cap the blocks-to-shards ratio.
_MAX_BLOCKS_PER_SHARD = 16

_OCCURRENCE_DTYPE = np.dtype([("high", "<u8"), ("low", "<u8"), ("doc_id", "<i8")])
_MAX_DOC_ID = np.iinfo(np.int64).max
_ESTIMATE, _OWNER = 1, 2
_REQUEST_SCHEMA = "asker bigint, topic bigint, shard bigint, content binary"
_RESPONSE_SCHEMA = (
    "addressee bigint, topic bigint, shard bigint, n_bits bigint, bits binary"
)
_RESULT_SCHEMA = """doc_id bigint, n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>,
    text string, copies bigint"""


class _WindowBlock:
    """The word windows of one block, indexed consecutively across documents, and the shard responses so far."""

    def __init__(
        self,
        docs: pa.Table,
        responses: pa.Table | None,
        width: int,
        layout: SketchLayout,
        n_shards: int,
    ):
        self.width = width
        self.n_shards = n_shards
        self.answers = responses
        # Collapse duplicates again so the requests are deterministic even if a retried task batched rows differently.
        self.docs = _collapse_duplicate_rows(docs)
        self.doc_ids = self.docs["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()
        self.texts = [
            _normalize_whitespace(text)
            for _, text in iter_texts(self.docs.to_batches())
        ]
        hashes = [hash_windows(hash_words(text), width) for text in self.texts]
        self.first_windows = np.cumsum([0, *map(len, hashes)])
        self.sketch = PartitionSketch(np.concatenate(hashes), layout)

    def _heard(self, topic: int) -> np.ndarray:
        responses = (
            self.answers.filter(pc.field("topic") == topic).sort_by("shard").to_pylist()
        )
        bits = [
            np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=row["n_bits"])
            for row in responses
        ]
        return np.concatenate([np.zeros(0, np.uint8), *bits]).view(bool)

    def _suspects(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the candidate duplicate windows and an occurrence (digest, ``doc_id``) for each."""
        windows = np.flatnonzero(self.sketch.estimated_repeated(self._heard(_ESTIMATE)))
        doc_indices = self.first_windows.searchsorted(windows, side="right") - 1
        digests = bytearray()
        for doc_index, doc_slice in iter_runs(doc_indices):
            text = self.texts[doc_index]
            start_words = windows[doc_slice] - self.first_windows[doc_index]
            offsets = _word_start_offsets(text)
            for start, end in zip(
                offsets[start_words].tolist(),
                (offsets[start_words + self.width] - 1).tolist(),
            ):
                digests += xxhash.xxh3_128_digest(text[start:end])
        occurrences = np.empty(len(windows), _OCCURRENCE_DTYPE)
        occurrences["high"], occurrences["low"] = (
            np.frombuffer(digests, "<u8").reshape(-1, 2).T
        )
        occurrences["doc_id"] = self.doc_ids[doc_indices]
        return windows, occurrences

    def claims(self) -> Iterator[tuple[int, bytes]]:
        """Yield the distinct candidate windows per shard, each with its smallest ``doc_id`` in this block."""
        earliest, _ = _find_first_occurrences(self._suspects()[1])
        shards = (earliest["high"] >> 32) * self.n_shards >> 32
        return (
            (shard, earliest[shard_slice].tobytes())
            for shard, shard_slice in iter_runs(shards)
        )

    def cleaned(self) -> Iterator[tuple]:
        """Yield each document's id, word count, removed word count, removed ranges, remaining text and copy count."""
        windows, occurrences = self._suspects()
        earliest, group_ids = _find_first_occurrences(occurrences)
        is_duplicate = np.zeros(self.first_windows[-1], bool)
        is_duplicate[windows] = self._heard(_OWNER)[group_ids] | (
            occurrences["doc_id"] > earliest["doc_id"][group_ids]
        )
        rows = self.docs.drop_columns("text").to_pylist()
        for row, text, doc_mask in zip(
            rows, self.texts, np.split(is_duplicate, self.first_windows[1:-1])
        ):
            yield row["doc_id"], *_remove_windows(
                text, np.flatnonzero(doc_mask), self.width
            ), row["copies"]


def _normalize_whitespace(text: bytes) -> bytes:
    return b" ".join(
        filter(
            None, (b" ".join(segment.split()) for segment in iter_text_segments(text))
        )
    )


def _word_start_offsets(text: bytes) -> np.ndarray:
    """Return the byte offset of each word in a single-spaced text, plus a sentinel at ``len(text) + 1``."""
    return np.flatnonzero(np.frombuffer(b" " + text + b" ", np.uint8) == ord(" "))


def _remove_windows(text: bytes, windows: np.ndarray, width: int) -> tuple:
    n_words = text.count(b" ") + bool(text)
    if not len(windows):
        return n_words, 0, [], text
    has_gap = np.diff(windows) > width
    starts = windows[np.append(True, has_gap)]
    ends = windows[np.append(has_gap, True)] + width
    offsets = _word_start_offsets(text)
    remaining = [
        text[offsets[a] : offsets[b] - 1]
        for a, b in zip([0, *ends], [*starts, n_words])
        if a < b
    ]
    return (
        n_words,
        int((ends - starts).sum()),
        list(zip(starts.tolist(), ends.tolist())),
        b" ".join(remaining),
    )


def _find_first_occurrences(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct digests with their smallest ``doc_id``, and the group index of each occurrence."""
    order = occurrences["high"].argsort()
    if (
        run_start_mask(occurrences["low"][order])
        & ~run_start_mask(occurrences["high"][order])
    ).any():
        order = np.lexsort([occurrences["low"], occurrences["high"]])
    ordered = occurrences.take(order)
    is_group_start = run_start_mask(ordered["high"], ordered["low"])
    earliest = ordered.compress(is_group_start)
    group_ids = np.empty(len(occurrences), np.int64)
    earliest["doc_id"] = np.minimum.reduceat(
        ordered["doc_id"], np.flatnonzero(is_group_start)
    )
    group_ids[order] = is_group_start.cumsum() - 1
    return earliest, group_ids


def _flag_cross_block_duplicates(parts: list[bytes]) -> list[np.ndarray]:
    """Return a mask per block of the windows in this shard that another block has under a smaller ``doc_id``."""
    occurrences = np.frombuffer(b"".join(parts), _OCCURRENCE_DTYPE)
    earliest, group_ids = _find_first_occurrences(occurrences)
    bounds = np.cumsum([len(part) // _OCCURRENCE_DTYPE.itemsize for part in parts])
    return np.split(occurrences["doc_id"] > earliest["doc_id"][group_ids], bounds[:-1])


def _process_shard_requests(
    requests: DataFrame, handler: Callable[[list[bytes]], Iterable[np.ndarray]]
) -> DataFrame:
    to_table = make_arrow_table_builder(_RESPONSE_SCHEMA)

    def process_shard(shard_requests: pa.Table) -> pa.Table:
        block_ids, topics, shards, payloads = (
            column.to_pylist() for column in shard_requests.columns
        )
        responses = zip(block_ids, topics, shards, handler(payloads))
        return to_table(
            [
                (*header, len(bits), np.packbits(bits).tobytes())
                for *header, bits in responses
            ]
        )

    return requests.groupBy("shard").applyInArrow(process_shard, _RESPONSE_SCHEMA)


def _collapse_duplicate_rows(docs: pa.Table) -> pa.Table:
    grouped = docs.group_by(["doc_id", "text"], use_threads=False).aggregate(
        [("copies", "sum")]
    )
    return grouped.rename_columns({"copies_sum": "copies"})


def _collapse_batch_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch's duplicate (id, text) rows into a count, since they would all hash to one block."""
    for batch in batches:
        yield from _collapse_duplicate_rows(pa.table(batch)).to_batches()


def remove_repeated_passages(
    docs: DataFrame, width: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every window of ``width`` words that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word ranges (``end``
    exclusive), and ``text``, the remaining words joined by single spaces. Windows are matched against the original
    input, not the cleaned output, and repeats within a single document are kept.

    Each task processes about ``block_bytes`` of text, or one longer document, and needs roughly 30 times that in
    memory. Larger blocks send fewer, larger messages, so increase it for terabyte-scale corpora.

    Null text is treated as empty, and long text is not truncated. Rows that share an id, including duplicate rows, are
    not deduplicated against each other, and a null id is treated as the largest. Other columns are ignored, and empty
    input gives an empty result.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    texts = select_texts(docs)
    # Add a fixed per-row overhead so that empty texts also count toward the size.
    n_bytes = texts.selectExpr("coalesce(sum(octet_length(text) + 64), 64)").first()[0]
    n_blocks = max(
        math.ceil(n_bytes / block_bytes),
        2 * docs.sparkSession.sparkContext.defaultParallelism,
    )
    n_shards = max(math.ceil(n_blocks / _MAX_BLOCKS_PER_SHARD), min(n_blocks // 2, 256))
    sketch_width = math.ceil(n_bytes / _BYTES_PER_CELL)
    layout = SketchLayout(
        sketch_width, _SKETCH_DEPTH, math.ceil(sketch_width * _SKETCH_DEPTH / n_shards)
    )
    make_block = partial(_WindowBlock, width=width, layout=layout, n_shards=n_shards)
    to_requests = make_arrow_table_builder(_REQUEST_SCHEMA)
    to_result = make_arrow_table_builder(_RESULT_SCHEMA)

    def request_estimates(key: tuple, rows: pa.Table) -> pa.Table:
        return to_requests(
            [
                (key[0].as_py(), _ESTIMATE, *part)
                for part in make_block(rows, None).sketch.parts()
            ]
        )

    def request_owners(key: tuple, rows: pa.Table, responses: pa.Table) -> pa.Table:
        return to_requests(
            [
                (key[0].as_py(), _OWNER, *part)
                for part in make_block(rows, responses).claims()
            ]
        )

    def clean_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        return to_result(list(make_block(rows, responses).cleaned()))

    collapsed = with_columns(texts, copies="1L").mapInArrow(
        _collapse_batch_duplicates, "doc_id bigint, text string, copies bigint"
    )
    # All three passes reuse this shuffle of the texts.
    partitioned = with_columns(
        collapsed, block=f"pmod(xxhash64(doc_id, text), {n_blocks})"
    ).repartition("block")
    blocks = partitioned.groupBy("block")
    estimates = _process_shard_requests(
        blocks.applyInArrow(request_estimates, _REQUEST_SCHEMA),
        partial(merge_and_answer, layout),
    )
    owner_requests = blocks.cogroup(estimates.groupBy("addressee")).applyInArrow(
        request_owners, _REQUEST_SCHEMA
    )
    responses = estimates.union(
        _process_shard_requests(owner_requests, _flag_cross_block_duplicates)
    )
    cleaned = blocks.cogroup(responses.groupBy("addressee")).applyInArrow(
        clean_block, _RESULT_SCHEMA
    )
    return with_columns(cleaned, copies="explode(sequence(1, copies))").drop("copies")
