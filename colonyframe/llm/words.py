"""Words of whole Arrow columns as 64-bit hashes, without a Python object per word.

A column's texts lie one after the other in a single byte buffer. Words are found there by a table
of delimiter bytes and hashed by differences of one running polynomial sum, so the cost is a few
NumPy passes over the bytes. Equal words have equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at a time; a longer text is handled alone.
BLOCK_BYTES = 1 << 20

#: Lower case of A to Z; other bytes stay, those of multi-byte characters among them.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes that belong to words: all but white space, or letters, digits and non-ASCII characters.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, *range(9, 14)]] = False
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) <= n:
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(max(n, BLOCK_BYTES) + 1, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        if n > BLOCK_BYTES:
            return tables[0], tables[1]  # for one very long text; not kept
        _powers = tables[0], tables[1]
    return _powers


class Block(NamedTuple):
    """Some consecutive texts of a column: their bytes, and where each begins (one more at the end)."""

    row: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Hash, first and past-last byte of each word; text i has the words first[i] to first[i + 1]."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def blocks(column: pa.Array) -> Iterator[Block]:
    """The texts of a string column in blocks of bounded size; null is empty."""
    if not len(column):
        return
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield Block(row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row])
        row = stop


def words(block: Block, inside: np.ndarray) -> Words:
    """Lower-cased words of a block: the longest runs of bytes for which ``inside`` holds."""
    n = len(block.data)
    solid = np.zeros(n + 2, dtype=bool)
    solid[1:-1] = inside[block.data]
    border = np.zeros(n + 1, dtype=bool)
    border[block.offsets] = True
    start = np.flatnonzero(solid[1:-1] & (~solid[:-2] | border[:-1]))
    end = np.flatnonzero(solid[1:-1] & (~solid[2:] | border[1:])) + 1
    powers, inverses = _power_tables(n)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[LOWER[block.data]] * powers[:n], out=total[1:])
    hashes = mix((total[end] - total[start]) * inverses[start])
    return Words(hashes, start, end, np.searchsorted(start, block.offsets))


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive words (none if there are fewer)."""
    out = np.zeros(max(0, len(hashes) - n + 1), dtype=np.uint64)
    for k in range(n):
        out = out * np.uint64(_BASE) + hashes[k:k + len(out)]
    return mix(out + np.uint64(n))


def stretches(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the words (or bytes' values) from each ``start`` up to each ``end``."""
    powers, inverses = _power_tables(len(hashes))
    total = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * powers[:len(hashes)], out=total[1:])
    return mix((total[end] - total[start]) * inverses[start] + (end - start).astype(np.uint64))


def byte_values(data: np.ndarray) -> np.ndarray:
    """A random value for each byte, for use with ``stretches``."""
    return _BYTE_VALUES[data]
