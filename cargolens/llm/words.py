"""Word scanning over whole Arrow string columns.

A column's UTF-8 bytes are cut into words and hashed with a handful of numpy
passes, so no Python object is made per word. Long columns are taken in
slices of rows, which bounds memory; a single text is never split.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Lookup table that is true outside the given inclusive byte ranges."""
    table = np.ones(256, bool)
    for low, high in ranges:
        table[low : high + 1] = False
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective 64-bit scrambling (splitmix64's output step)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


LETTER = np.arange(256, dtype=np.uint64)
LETTER[65:91] += np.uint64(32)  # A-Z count as a-z
LOWER_CODE = mix((LETTER + np.uint64(1)) * _STEP)
EXACT_CODE = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _STEP)


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base's powers 0..n-1 and their inverses, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        up = np.full(size, _BASE, np.uint64)
        down = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        _powers = np.cumprod(up), np.cumprod(down)
    return _powers


class Words(NamedTuple):
    """Words of a slice: row of each, byte range in ``data``, 64-bit hash; ``first`` holds each row's first word."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    first: np.ndarray
    data: np.ndarray


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """The batch in row ranges of about SLICE_BYTES of ``text``, at least one row each."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        before = sizes[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, "right")))
        yield batch.slice(at, stop - at)
        at = stop


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the offset of each (nulls are empty)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data else np.empty(0, np.uint8)
    return data, at - at[0]


def scan(texts: pa.Array, in_word: np.ndarray, codes: np.ndarray = LOWER_CODE) -> Words:
    """All words (maximal runs of ``in_word`` bytes) of all texts; a word never spans two texts."""
    data, at = raw_bytes(texts)
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = in_word[data]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edge = at[(at > 0) & (at < n)]
    begins[edge] |= inside[edge + 1]
    ends[edge - 1] |= inside[edge]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = power_tables(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(codes[data] * up[:n], out=total[1:])
    code = mix((total[end] - total[start]) * down[start])
    first = np.searchsorted(start, at)
    row = np.repeat(np.arange(len(at) - 1), np.diff(first))
    return Words(row, start, end, code, first, data)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every run of ``size`` words; a row with fewer words, but not none, gives its whole sequence once."""
    n, counts = len(words.code), np.diff(words.first)
    padded = np.concatenate([words.code, np.zeros(size, np.uint64)])
    odd = mix(np.arange(1, size + 1, dtype=np.uint64) * _STEP) | np.uint64(1)
    whole = np.zeros(n, np.uint64)
    for j in range(size):
        whole += padded[j : j + n] * odd[j]
    full = np.arange(n) + size <= words.first[1:][words.row]
    rows, codes = [words.row[full]], [mix(whole[full])]
    for length in range(1, size):
        short = np.flatnonzero(counts == length)
        part = np.full(len(short), length, np.uint64)
        for j in range(length):
            part += words.code[words.first[short] + j] * odd[j]
        rows.append(short)
        codes.append(mix(part ^ _STEP))
    row, code = np.concatenate(rows), np.concatenate(codes)
    return row, code
