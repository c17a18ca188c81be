"""Words of text batches and their 64-bit hashes, computed with numpy on UTF-8 bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Hashes are equal for equal words (or runs of words)
in every task and every run; two different runs share one by chance about once
in 2**64 pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STEP = 0x9E3779B97F4A7C15
_WORD_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit value; a one-to-one mapping."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP)) | np.uint64(1)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, at least n of each."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, SLICE_BYTES)
        _powers[:] = [np.cumprod(np.full(size, base, dtype=np.uint64))
                      for base in (_STEP, pow(_STEP, -1, 1 << 64))]
    return _powers


class Words(NamedTuple):
    """Words of a batch in text order; ``row`` is the row each one comes from."""

    hash: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    bounds: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offset where each row begins; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, values = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if values is None or bounds[-1] == bounds[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(values, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def stretches(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every unbroken run of true bytes; runs end where a row does."""
    edge = np.zeros(len(inside) + 1, dtype=bool)
    edge[bounds] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last[:-1] &= ~inside[1:] | edge[1:-1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hash of the bytes of each span."""
    power, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_BYTE_LOWER if lower else _BYTE)[data] * power[:len(data)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start])


def find_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of all rows; ``lower`` treats A-Z as a-z."""
    data, bounds = text_bytes(texts)
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(np.empty(0, np.uint64), none, none, none, data, bounds)
    start, end = stretches(~_SPACE[data], bounds)
    row = np.searchsorted(bounds, start, side="right") - 1
    return Words(hash_spans(data, start, end, lower), row, start, end, data, bounds)


def runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``length`` words within a row, and the index of its first word."""
    n = len(words.hash) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    value = np.zeros(n, np.uint64)
    for k in range(length):
        value *= _WORD_STEP
        value += words.hash[k:k + n]
    whole = np.flatnonzero(words.row[:n] == words.row[length - 1:])
    return mix(value[whole]), whole


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
           ) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text, or one longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = text_bytes(batch.column(batch.schema.get_field_index(column)))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(bounds, bounds[at] + size, side="right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            yield batch.slice(at, to - at)
            at = to
