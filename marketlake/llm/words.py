"""Words of whole texts as 64-bit hashes, taken straight from Arrow string buffers.

Texts are handled a few hundred kilobytes at a time, so memory follows the longest single text and
not the size of a batch. All functions are pure numpy and run inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 1 << 13
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

#: A byte table per kind of word: 1 where the byte belongs to a word. Bytes from 0x80 are parts of
#: characters outside ASCII.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
LETTERS_DIGITS = np.zeros(256, bool)
LETTERS_DIGITS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


class Words(NamedTuple):
    """Words of a run of rows: their row (from 0 within the run) and, by word, hash and byte span."""

    rows: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    prefix: np.ndarray  # running byte sums, from which hashes of parts of words come


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        n = max(n, CHUNK_BYTES * 2)
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            factors = np.full(n, base, np.uint64)
            factors[0] = 1
            _powers[i] = np.multiply.accumulate(factors)
    return _powers[0], _powers[1]


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte spans; equal bytes have equal hashes wherever they stand."""
    inverse = _power_tables(len(prefix))[1]
    return mix((prefix[ends] - prefix[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def runs(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows of about `chunk_bytes` of text: first row, row after the last, bytes in
    which A-Z are lower-cased, and row offsets into them. NULL counts as the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1)
        last = min(last, first + CHUNK_ROWS, len(column))
        yield first, last, LOWER[data[offsets[first] : offsets[last]]], offsets[first : last + 1] - offsets[first]
        first = last


def split_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """The words (maximal stretches of `word_bytes`) of the rows that `offsets` cut out of `data`."""
    n = len(data)
    prefix = np.zeros(n + 1, np.uint64)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, np.zeros(0, np.uint64), none, none, prefix)
    inside = word_bytes[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    np.cumsum(_BYTE_CODES[data] * _power_tables(n + 1)[0][:n], out=prefix[1:])
    rows = np.searchsorted(offsets, starts, "right") - 1
    return Words(rows, span_hashes(prefix, starts, ends), starts, ends, prefix)
