"""Reading text columns as bytes inside Arrow tasks: slicing, words and their hashes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_RNG = np.random.default_rng(20240401)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: Space, tab, line feed, vertical tab, form feed and carriage return end a word.
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True

#: A random odd value for each byte; A-Z count as a-z and spaces as nothing.
_BYTE_VALUE = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_BYTE_VALUE[SPACE] = 0


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes back to back and the offsets between them; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts batches between rows so that each holds about ``most_bytes`` of text. A longer
    text stays whole, alone in its batch."""
    for batch in batches:
        sizes = utf8(batch.column(column))[1]
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(sizes, sizes[start] + most_bytes, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(count, _MULTIPLIER), np.full(count, _INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash multiplier and of its inverse modulo 2**64."""
    up, down = _powers(1 << max(16, (count - 1).bit_length()))
    return up[:count], down[:count]


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and 64-bit hash of every word, and the number of words before each text.
    Words are runs without white space and compare without regard to the case of A-Z."""
    inside = ~SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = bounds[:-1][bounds[:-1] < bounds[1:]]
    starts[first] = inside[first]
    at = np.flatnonzero(starts)
    if not len(at):
        return at, np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    up, down = powers(len(data))
    hashes = np.add.reduceat(_BYTE_VALUE[data] * up, at) * down[at]
    return at, mixed(hashes), np.searchsorted(at, bounds)
