"""Vectorised word hashes of whole text columns.

An Arrow string column is one buffer of UTF-8 bytes plus offsets. The functions
here find the words of all its rows at once and hash them with a few numpy
passes over the bytes, so no Python string is made per row or word.

A word is a maximal run of bytes other than space and 0x09 to 0x0D, with A-Z
lower-cased. Hashes are the same in every process and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Rows are hashed in blocks of about this many bytes, which bounds memory to
# some tens of bytes per byte of a block. A longer single text is one block.
BLOCK_BYTES = 1 << 20
MAX_BLOCK_ROWS = 60_000

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
HASH_BITS = 48


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    codes = np.arange(256, dtype=np.uint64)
    lowered = np.where((codes >= 65) & (codes <= 90), codes + np.uint64(32), codes)
    in_word = np.ones(256, dtype=bool)
    in_word[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
    return mix(lowered + np.uint64(1)), in_word


_BYTE_CODES, _IN_WORD = _byte_tables()
_powers: dict[str, np.ndarray] = {}


def _power_table(name: str, base: np.uint64, length: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64, kept for the next block."""
    table = _powers.get(name)
    if table is None or len(table) < length:
        table = np.full(max(length, BLOCK_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[name] = table
    return table[:length]


@dataclass
class Words:
    """The words of a block of rows, in text order."""

    hashes: np.ndarray  # one 64-bit hash per word
    rows: np.ndarray    # the row of each word, counted from the block's first
    counts: np.ndarray  # words per row


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, row offsets, bytes) of consecutive row blocks; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=wide)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), first + MAX_BLOCK_ROWS, len(column))
        start, end = offsets[first], offsets[last]
        yield first, offsets[first:last + 1] - start, raw[start:end]
        first = last


def block_words(offsets: np.ndarray, data: np.ndarray) -> Words:
    """All words of a block from :func:`text_blocks`."""
    rows = len(offsets) - 1
    if len(data) == 0:
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(rows, np.int64))
    inside = _IN_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    edges = edges[inside[edges] & inside[edges - 1]]  # two rows meet without a space
    begins[edges] = True
    finishes[edges - 1] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power_table("up", _MULTIPLIER, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power_table("down", _INVERSE, len(data))[starts])
    counts = np.diff(np.searchsorted(starts, offsets))
    return Words(hashes, np.repeat(np.arange(rows), counts), counts)


def block_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each row of a block: (rows, 48-bit hashes), both sorted.

    A shingle is ``width`` words in a row. A text with fewer words has its whole
    word sequence as its only shingle; one without words has none.
    """
    n = len(words.hashes)
    if n == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    firsts = np.concatenate(([0], np.cumsum(words.counts)))[:-1]
    place = np.arange(n) - firsts[words.rows]
    left = words.counts[words.rows] - place
    total = np.zeros(n, dtype=np.uint64)
    factor = _power_table("up", _MULTIPLIER, width + 2)
    for step in range(width):
        here = np.zeros(n, dtype=np.uint64)
        here[:n - step] = words.hashes[step:]
        total += np.where(left > step, here, np.uint64(0)) * factor[step + 1]
    total += np.minimum(left, width).astype(np.uint64)
    kept = (left >= width) | (place == 0)
    key = mix(total[kept]) >> np.uint64(64 - HASH_BITS)
    key |= words.rows[kept].astype(np.uint64) << np.uint64(HASH_BITS)
    key.sort()
    if len(key) > 1:
        key = key[np.concatenate(([True], key[1:] != key[:-1]))]
    return (key >> np.uint64(HASH_BITS)).astype(np.int64), key & np.uint64((1 << HASH_BITS) - 1)


def long_lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """An Arrow column of 64-bit integer lists over one flat value array."""
    offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int64)))
