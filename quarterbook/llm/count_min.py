"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005) for detecting keys that occur more than once.

The table grows with the corpus and is sharded. Each partition builds a sparse sketch containing only its nonzero
cells, with counts that saturate at two. Each shard sums its part of every partition's sketch and returns one bit per
cell to each partition, indicating whether the merged count exceeds one.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import zstandard

from quarterbook.llm.words import run_start_mask, iter_runs, mix_hashes


class SketchLayout(NamedTuple):
    """A ``depth`` by ``width`` table, flattened in row-major order and split into shards of ``shard_cells`` cells."""

    width: int
    depth: int
    shard_cells: int


def _compress_cells(cells: np.ndarray, is_repeated: np.ndarray) -> bytes:
    """Delta-encode, byte-shuffle and compress sorted cells. The deltas are small, so each takes just over one byte."""
    entries = (np.diff(cells, prepend=0) << 1 | is_repeated).astype("<u4")
    byte_planes = entries.view(np.uint8).reshape(-1, 4).T
    compressor = zstandard.ZstdCompressor(level=1).compressobj(size=entries.nbytes)
    parts = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in byte_planes
    ]
    return b"".join(parts) + compressor.flush()


def _decompress_cells(part: bytes) -> tuple[np.ndarray, np.ndarray]:
    byte_planes = np.frombuffer(zstandard.decompress(part), np.uint8).reshape(4, -1)
    entries = np.stack(byte_planes, axis=1).view("<u4").ravel()
    return (entries >> 1).cumsum(dtype=np.int64), 1 + (byte_planes[0] & 1)


class PartitionSketch:
    """A sparse count-min sketch of one partition's 64-bit keys."""

    def __init__(self, keys: np.ndarray, layout: SketchLayout):
        self._keys, self._layout = keys, layout

    def _cells(self, row: int) -> np.ndarray:
        return (mix_hashes(self._keys + row) % self._layout.width).view(
            np.int64
        ) + row * self._layout.width

    def parts(self) -> Iterator[tuple[int, bytes]]:
        """Yield the index and compressed part of each non-empty shard, in ascending shard order."""
        sorted_cells = np.concatenate(
            [np.sort(self._cells(row)) for row in range(self._layout.depth)]
        )
        is_run_start = run_start_mask(sorted_cells)
        is_repeated = ~np.append(is_run_start, True)[1:][is_run_start]
        shards, cells = np.divmod(sorted_cells[is_run_start], self._layout.shard_cells)
        for shard, shard_slice in iter_runs(shards):
            yield shard, _compress_cells(cells[shard_slice], is_repeated[shard_slice])

    def estimated_repeated(self, cell_flags: np.ndarray) -> np.ndarray:
        """Return whether each key's merged count exceeds one in every row, given the concatenated flags of all parts."""
        is_repeated = np.ones(len(self._keys), bool)
        for row in range(self._layout.depth):
            cells, inverse = np.unique(self._cells(row), return_inverse=True)
            is_repeated &= cell_flags[inverse]
            cell_flags = cell_flags[len(cells) :]
        return is_repeated


def merge_and_answer(
    layout: SketchLayout, parts: Sequence[bytes]
) -> Iterator[np.ndarray]:
    """Sum the parts of one shard and return, for each part, a mask of its cells whose merged count exceeds one."""
    counts = np.zeros(layout.shard_cells, np.uint8)
    for cells, part_counts in map(_decompress_cells, parts):
        counts[cells] = np.minimum(counts[cells] + part_counts, 2)
    return (counts[cells] > 1 for cells, _ in map(_decompress_cells, parts))
