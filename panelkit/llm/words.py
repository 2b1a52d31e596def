"""Word splitting and hashing of whole Arrow text columns with numpy.

The functions run inside Spark tasks on one Arrow batch at a time. They cut a
batch into chunks of a few megabytes, so that memory stays bounded by the chunk
or by the longest single text, and never loop over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21

# Bytes that end a word: white space only, or every ASCII character but letters and digits.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, UTF-8 bytes, offsets of the rows in them); null counts as empty."""
    column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(offsets, kind)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, end, data[offsets[first]: offsets[end]], offsets[first: end + 1] - offsets[first]
        first = end


class WordHasher:
    """Hash the words of a chunk of texts; a word is a longest run of bytes outside ``separators``.

    A-Z count as a-z unless ``keep_case``. Equal words have equal hashes in every task and run.
    """

    def __init__(self, separators: bytes, keep_case: bool = False):
        values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
        if not keep_case:
            values[65:91] = values[97:123]
        values[list(separators)] = 0
        self.values = values
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _reserve(self, n: int) -> None:
        if len(self.powers) < n:
            steps = np.ones(n, np.uint64)
            steps[1:] = _BASE
            self.powers = np.multiply.accumulate(steps)
            steps[1:] = _INVERSE
            self.inverses = np.multiply.accumulate(steps)

    def starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Byte positions at which words start."""
        inside = self.values[data] != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        first = offsets[:-1][offsets[:-1] < offsets[1:]]
        begins[first] = inside[first]
        return np.flatnonzero(begins)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all words in order, and for each text its first word's index (and the total)."""
        starts = self.starts(data, offsets)
        bounds = np.searchsorted(starts, offsets)
        if not len(starts):
            return np.zeros(0, np.uint64), bounds
        self._reserve(len(data))
        sums = np.add.reduceat(self.values[data] * self.powers[: len(data)], starts)
        return mix(sums * self.inverses[starts]), bounds


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text that has words is one run."""
    if not len(hashes):
        return hashes
    width = min(size, len(hashes))
    n = len(hashes) - width + 1
    total = np.full(n, width, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + hashes[k: k + n]
    return mix(total)


def lookup(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Index of each key in the sorted ``table``, or -1."""
    if not len(table):
        return np.full(len(keys), -1, np.int64)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)
