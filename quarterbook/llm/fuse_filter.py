"""A static binary fuse filter (Graf and Lemire, 2022) over 64-bit keys, built and queried within a task.

It uses 9 to 10 bits per key, has no false negatives, and has a false positive rate of 1/256.
"""

import math
from itertools import count
from typing import NamedTuple

import numpy as np

from quarterbook.llm.words import mix_hashes


class FuseFilter(NamedTuple):
    """A filter that maps each key to one cell in each of three consecutive segments, which XOR to its fingerprint."""

    seed: int
    segment_length: int
    cells: bytes

    def locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the three cell indices and the fingerprint of each key."""
        length = self.segment_length
        hashes = mix_hashes(keys + self.seed)
        rehashed = mix_hashes(hashes)
        segment_start = (hashes % (len(self.cells) // length - 2)) * length
        cells = [
            segment_start + i * length + ((rehashed >> (8 + 18 * i)) & (length - 1))
            for i in range(3)
        ]
        return np.stack(cells, axis=1).astype(np.int64), rehashed.astype(np.uint8)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        cells, fingerprints = self.locate(keys)
        return (
            np.bitwise_xor.reduce(np.frombuffer(self.cells, np.uint8)[cells], axis=1)
            == fingerprints
        )


def _peel(cells: np.ndarray, n_cells: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Iteratively remove keys that map to a singleton (degree-one) cell; return each round's key indices and cells."""
    degrees = np.bincount(cells.ravel(), minlength=n_cells)
    key_index_sums = np.zeros(n_cells, np.int64)
    np.add.at(key_index_sums, cells.ravel(), np.arange(len(cells)).repeat(3))
    rounds = []
    singletons = np.flatnonzero(degrees == 1)
    while len(singletons):
        key_indices, first_indices = np.unique(
            key_index_sums[singletons], return_index=True
        )
        rounds.append((key_indices, singletons[first_indices]))
        affected_cells = cells[key_indices].ravel()
        np.subtract.at(degrees, affected_cells, 1)
        np.subtract.at(key_index_sums, affected_cells, key_indices.repeat(3))
        singletons = affected_cells[degrees[affected_cells] == 1]
    return rounds


def build_filter(keys: np.ndarray) -> FuseFilter:
    """Build a filter from ``keys``, which may be empty or contain duplicates. The result depends only on the key set."""
    keys = np.unique(keys)
    # Sizing recommended by the paper for 3-wise filters.
    n_keys = max(len(keys), 2)
    segment_length = 1 << min(int(math.log(n_keys, 3.33) + 2.25), 18)
    capacity = n_keys * max(1.125, 0.875 + 0.25 * math.log(1_000_000, n_keys))
    for seed in count():
        table = np.zeros(
            max(math.ceil(capacity * 1.02**seed / segment_length), 3) * segment_length,
            np.uint8,
        )
        cells, fingerprints = FuseFilter(seed, segment_length, table.tobytes()).locate(
            keys
        )
        rounds = _peel(cells, len(table))
        if sum(len(peeled) for peeled, _ in rounds) == len(keys):
            for peeled, assigned_cells in reversed(rounds):
                table[assigned_cells] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                    table[cells[peeled]], axis=1
                )
            return FuseFilter(seed, segment_length, table.tobytes())
