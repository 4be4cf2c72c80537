"""Byte-level text handling in numpy, shared by the operators that run in Python tasks.

Texts stay as the UTF-8 bytes that Arrow delivers. Words and their hashes are
found for many texts at once, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes handled at once. Working arrays take about 60 times as much memory.
CHUNK_BYTES = 1 << 19

_WHITE = [0x20, *range(0x09, 0x0E)]


def _table(outside: list[int]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[outside] = False
    return table


#: Bytes inside a word: everything but ASCII white space.
WORDS = _table(_WHITE)
#: Bytes inside a word: ASCII letters and digits, and all bytes of other characters.
ALPHANUMERIC = _table([b for b in range(128) if not chr(b).isalnum()])


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split an Arrow string column into runs of rows of about ``limit`` bytes.

    Yields (first row, bytes, offsets). A null text counts as empty. A text longer
    than the limit comes alone and whole.
    """
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, side="right")) - 1)
        yield first, data[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    codes = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    codes[65:91] = codes[97:123]  # A-Z hash like a-z
    return codes


_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = []


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and their inverses, at least ``n`` of each."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        made = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            row = np.full(size, base, dtype=np.uint64)
            row[0] = 1
            made.append(np.cumprod(row, dtype=np.uint64))
        _powers[:] = made
    return _powers[0], _powers[1]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all of them."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def span_sums(codes: np.ndarray) -> np.ndarray:
    """Prefix sums from which `span_hash` takes the hash of any span."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * powers(len(codes))[0][:len(codes)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the codes in [start, end), the same wherever the span stands."""
    return mixed((sums[ends] - sums[starts]) * powers(len(sums))[1][starts] + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = WORDS
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words (A-Z as a-z), each text's first word, and the ends of the words in bytes.

    Words of text ``i`` are ``hashes[first[i]:first[i + 1]]``.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), np.zeros(0, np.int64)
    here = inside[data]
    before = np.empty_like(here)
    before[0], before[1:] = False, here[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after = np.empty_like(here)
    after[-1], after[:-1] = False, here[1:]
    after[(offsets[1:] - 1)[offsets[1:] > 0]] = False
    starts, ends = np.flatnonzero(here & ~before), np.flatnonzero(here & ~after) + 1
    hashes = span_hash(span_sums(_byte_codes()[data]), starts, ends)
    return hashes, np.searchsorted(starts, offsets), ends
