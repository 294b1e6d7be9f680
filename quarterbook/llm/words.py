"""Executor-side helpers for splitting text, hashing words and word windows, and dictionary-encoding chunks.

A word is a run of bytes other than space and U+0009 to U+000D, matching the behavior of ``bytes.split``.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

_WHITESPACE_PATTERN = re.compile(rb"\s")
_SEGMENT_BYTES = 1 << 20
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Added to each document's size so that a block of empty texts is also bounded.
_DOCUMENT_OVERHEAD_BYTES = 128


class DictionaryEncodedChunks(NamedTuple):
    """Dictionary-encoded texts: ``numbers`` indexes the ``distinct`` chunks, and ``starts`` holds per-text offsets."""

    distinct: pa.Array
    numbers: pa.Array
    starts: np.ndarray


def iter_text_segments(text: bytes) -> Iterator[bytes]:
    """Split a text at whitespace into segments of about 1 MiB, to avoid building one huge list of words."""
    start = 0
    while match := _WHITESPACE_PATTERN.search(text, start + _SEGMENT_BYTES):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def hash_words(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each word, in order."""
    words = chain.from_iterable(map(bytes.split, iter_text_segments(text)))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every output bit depends on all input bits."""
    mixed = (hashes ^ (hashes >> 32)) * _HASH_MULTIPLIER
    mixed ^= mixed >> 29
    mixed *= _HASH_MULTIPLIER
    return mixed ^ (mixed >> 32)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` words, by repeatedly combining two shorter windows."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix_hashes(hashes[:-step]) + hashes[step:] * _HASH_MULTIPLIER
        current_width += step
    return hashes


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal rows in the sorted columns."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield each distinct value of a sorted array with the slice it occupies."""
    bounds = [*np.flatnonzero(run_start_mask(values)), len(values)]
    return ((int(values[start]), slice(start, end)) for start, end in pairwise(bounds))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on hashes."""
    ordered = np.sort(values)
    return ordered[run_start_mask(ordered)]


def iter_blocks(
    docs: Iterable[tuple], block_bytes: int
) -> Iterator[tuple[list, list[bytes]]]:
    """Batch (id, text) pairs into parallel lists of ids and texts, flushing once a block reaches ``block_bytes``."""
    doc_ids, texts, size = [], [], 0
    for doc_id, text in docs:
        doc_ids.append(doc_id)
        texts.append(text)
        size += len(text) + _DOCUMENT_OVERHEAD_BYTES
        if size >= block_bytes:
            yield doc_ids, texts
            doc_ids, texts, size = [], [], 0
    if texts:
        yield doc_ids, texts


def dictionary_encode_chunks(
    texts: list[bytes], split_rules: dict[bytes, bytes]
) -> DictionaryEncodedChunks:
    """Split the texts into chunks and dictionary-encode them.

    A split occurs wherever a byte from a key of ``split_rules`` is followed by a byte from that key's value.
    """
    joined = b"".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])

    def is_in(byte_set: bytes) -> np.ndarray:
        return np.frombuffer(
            joined.translate(bytes(value in byte_set for value in range(256))), bool
        )

    is_boundary = np.zeros(len(joined) + 1, bool)
    for before, after in split_rules.items():
        is_boundary[1:-1] |= is_in(before)[:-1] & is_in(after)[1:]
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(joined)]
    chunks = pa.Array.from_buffers(
        pa.large_binary(), len(chunk_offsets) - 1, buffers
    ).dictionary_encode()
    return DictionaryEncodedChunks(
        chunks.dictionary, chunks.indices, chunk_offsets.searchsorted(text_offsets)
    )
