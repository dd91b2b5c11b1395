"""Vectorised access to the words of an Arrow text column.

A word is a run of bytes other than space and the control characters 0x09-0x0D.  All
functions work on slices of about a megabyte, so memory does not grow with the batch; a
longer document makes a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values so that every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def byte_codes(lower: bool) -> np.ndarray:
    """A random-looking 64-bit value per byte; with ``lower``, A-Z count as a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x2545F4914F6CDD1D))
    if lower:
        codes[65:91] = codes[97:123]
    return codes


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, _INVERSE):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(max(SLICE_BYTES + 1, 1 << int(n).bit_length()))


def prefix_hashes(data: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Running polynomial hash: ``range_hash`` reads the hash of any byte range from it."""
    up, _ = powers(len(data) + 1)
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[:len(data)], out=out[1:])
    return out


def range_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes in ``[start, end)``; equal strings hash alike wherever they stand."""
    _, down = powers(len(prefix))
    return mix((prefix[end] - prefix[start]) * down[start])


def text_slices(column: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first, last, data, offsets)``: rows first to last, their UTF-8 bytes and where
    each row starts in them.  A null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, where, raw = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def small_batches(batches: Iterable[pa.RecordBatch], text_column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about a megabyte of text, so that what is made of one stays small."""
    for batch in batches:
        for first, last, _, _ in text_slices(batch[text_column]):
            yield batch.slice(first, last - first)


def word_bounds(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = _SPACE
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each document the number of its first word.

    ``separators`` says for each of the 256 byte values whether it stands between words.
    """
    solid = np.empty(len(data) + 2, bool)
    solid[0] = solid[-1] = False
    np.logical_not(separators[data], out=solid[1:-1])
    begins, ends = solid[1:-1] & ~solid[:-2], solid[1:-1] & ~solid[2:]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    begins[inner] = solid[inner + 1]
    ends[inner - 1] = solid[inner]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return start, end, np.searchsorted(start, offsets)


def shingles(data: np.ndarray, offsets: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """For each document, the sorted distinct hashes of its runs of ``words`` words.

    A-Z count as a-z.  A document with fewer words has one shingle, its whole sequence; one
    without words has none.
    """
    start, end, first = word_bounds(data, offsets)
    if len(start):
        hashes = range_hash(prefix_hashes(data, byte_codes(lower=True)), start, end)
        count = max(len(hashes) - words + 1, 0)
        runs = np.zeros(count, np.uint64)
        for k in range(words):
            runs = mix(runs * np.uint64(3) + hashes[k:k + count]) if k else hashes[:count].copy()
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= words:
            own = np.sort(runs[a:b - words + 1])
            yield own[np.append(True, own[1:] != own[:-1])]
        elif b > a:
            whole = np.array([b - a], np.uint64)
            for k in range(a, b):
                whole = mix(whole * np.uint64(3) + hashes[k:k + 1])
            yield whole
        else:
            yield np.zeros(0, np.uint64)
