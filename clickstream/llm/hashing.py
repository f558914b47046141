"""Vectorised hashing of words and word shingles for Arrow string columns.

Texts are hashed as UTF-8 bytes, a few hundred kilobytes at a time, with no
Python work per word. ASCII letters hash alike in either case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18

#: Bytes inside words that are separated by white space only.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes inside words made of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[0x41:0x5B] = _BYTE_VALUES[0x61:0x7B]
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit values over the whole word."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        factors = np.full(max(size, 2 * CHUNK_BYTES), base, np.uint64)
        factors[0] = 1
        table = _powers[base] = np.multiply.accumulate(factors)
    return table


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets and UTF-8 bytes of a string column; nulls must be filled in before."""
    if not len(column):
        return np.zeros(1, np.int64), np.empty(0, np.uint8)
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return offsets, np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)


def row_chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about ``limit`` bytes each, one row at least."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, min(last, rows)
        first = last


def hashed_words(column: pa.Array, inside: np.ndarray = SPACED) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, word hashes, bounds) for runs of rows.

    Row ``first + i`` has the hashes ``bounds[i]`` to ``bounds[i + 1]``.
    """
    offsets, data = string_buffers(column)
    for first, last in row_chunks(offsets):
        rows = offsets[first : last + 1] - offsets[first]
        chunk = data[offsets[first] : offsets[last]]
        size = len(chunk)
        # A zero on either side and the row starts separate words as white space does.
        word = np.zeros(size + 1, bool)
        word[:size] = inside[chunk]
        opens, closes = word.copy(), word.copy()
        opens[1:] &= ~word[:-1]
        closes[:-1] &= ~word[1:]
        starts_of_rows = rows[:-1][rows[:-1] < size]
        opens[starts_of_rows] |= word[starts_of_rows]
        inner = starts_of_rows[starts_of_rows > 0]
        closes[inner - 1] |= word[inner - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[chunk] * _power_table(_BASE, size)[:size], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, size + 1)[starts])
        yield first, hashes, np.searchsorted(starts, rows)


def run_hashes(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, most: int) -> np.ndarray:
    """Hashes of runs of words; none is longer than ``most``, which is part of the hash."""
    padded = np.concatenate([words, np.zeros(most, np.uint64)])
    total = lengths.astype(np.uint64)
    for i in range(most):
        total = total * np.uint64(_BASE) + np.where(lengths > i, padded[starts + i], np.uint64(0))
    return mix(total)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``width`` words, and the rows' bounds in them.

    A row with fewer words, but not none, has one shingle: its whole sequence.
    """
    counts = np.diff(bounds)
    found = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(found)])
    starts = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], found)
    return run_hashes(words, starts, np.repeat(np.minimum(counts, width), found), width), out_bounds
